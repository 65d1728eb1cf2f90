"""Whitening of embeddings by covariances that are exact until they are divided.

Components are counted in whole 64ths, so sums of squares are whole numbers of any
size. Spark adds up the squared centred values of every dimension and of the sum of
every two dimensions. As ``var(a + b) = var(a) + var(b) + 2 cov(a, b)``, differences of
these variances give all covariances. That table has one entry for each pair of
dimensions, whatever the number of rows; its eigenvectors turn the vectors into
uncorrelated components of variance one, the widest first.

Vectors that are null or hold null or non-finite numbers are left out, and so are
those with a number beyond ``LARGEST``. Of vectors of several lengths, the most
frequent length counts (of equals the longest). Components along which the vectors
do not differ have no scale and are left out; an empty table has none. Repeated rows
count each and come back each. Only the named columns are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm.vectors import finite_vectors, matrix, of_one_length
from tenantscope.sources.tables import read_parquet_table

STEPS = 64  # whole steps in one unit of a component
SHIFT = 1_000_000
LARGEST = float(2 ** 34)
COMPONENTS = 32
# A component of less variance than this, relative to the widest, is rounding noise.
_LEAST_SHARE = 1e-10
_BLOCK = 4096
_WHOLE = pa.decimal128(38, 0)
_MOST = 10 ** 38


@dataclass
class Whitening:
    """What turns vectors into whitened components."""

    rows: int
    middle: np.ndarray  # mean of every dimension, rounded down
    rest: np.ndarray  # what the values of all rows add up to beyond it
    explained: np.ndarray  # share of all variance, by component
    weights: np.ndarray  # dimensions by components
    identity_error: float = 0.0

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.middle) - self.rest / self.rows


def in_steps(vectors: pa.Array) -> np.ndarray:
    """Components as whole numbers of steps."""
    return np.floor(matrix(vectors) * STEPS).astype(np.int64) + SHIFT


def _sum_of_squares(values: np.ndarray, axis: int) -> np.ndarray:
    """Exact sums of squares, with Python's integers where 64 bits could overflow."""
    largest = int(np.abs(values).max(initial=0))
    if largest * largest * values.shape[axis] >= 1 << 63:
        values = values.astype(object)
    return (values * values).sum(axis=axis)


def _whole_numbers(values) -> pa.Array:
    """Whole numbers as decimals; null beyond 38 digits."""
    return pa.array([Decimal(int(x)) if abs(int(x)) < _MOST else None for x in values], _WHOLE)


def _added_up(vectors: DataFrame, measure, size: int, kind: str) -> list:
    """Sums over all rows of the ``size`` numbers that ``measure`` gives for a block of rows."""
    def partial(batches):
        total = np.zeros(size, object if kind != "double" else float)
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                total = total + measure(in_steps(batch.column("vector").slice(start, _BLOCK)))
        values = pa.array(total) if kind == "double" else _whole_numbers(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), values], names=["place", "value"])

    found = vectors.select("vector").mapInArrow(partial, f"place long, value {kind}")
    return [row[1] for row in found.groupBy("place").agg(F.sum("value")).orderBy("place").collect()]


def _covariances(vectors: DataFrame, rows: int, middle: np.ndarray, rest: list[int]) -> np.ndarray:
    """Covariances of all dimensions, each rounded once."""
    size = len(middle)
    pairs = list(combinations(range(size), 2))

    def squares(steps: np.ndarray) -> np.ndarray:
        steps = steps - middle
        sums = [_sum_of_squares(steps[:, a + 1:] + steps[:, a:a + 1], 0) for a in range(size - 1)]
        return np.concatenate([_sum_of_squares(steps, 0), *sums]).astype(object)

    sums = [int(x) for x in _added_up(vectors, squares, size + len(pairs), "decimal(38,0)")]
    # Variances times the squared number of rows are whole: the mean's remainder is taken off exactly.
    single = [rows * sums[a] - rest[a] ** 2 for a in range(size)]
    out = np.diag([x / rows ** 2 for x in single])
    for (a, b), total in zip(pairs, sums[size:]):
        out[a, b] = out[b, a] = (rows * total - (rest[a] + rest[b]) ** 2 - single[a] - single[b]) / (2 * rows ** 2)
    return out


def usable(rows: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int]:
    """(id, vector) of the rows that take part, and the length of their vectors (0 if there are none)."""
    vectors = finite_vectors(rows, id_column, vector_column).where(
        F.forall("vector", lambda x: F.abs(x) < LARGEST) & (F.size("vector") > 0))
    return of_one_length(vectors)[:2]


def fit(vectors: DataFrame, length: int, most: int = COMPONENTS) -> Whitening | None:
    """Learn up to ``most`` components from all vectors; None without vectors."""
    if not length:
        return None
    totals = [int(x) for x in _added_up(
        vectors, lambda steps: np.append(steps.sum(axis=0), len(steps)).astype(object), length + 1, "decimal(38,0)")]
    rows = totals.pop()
    middle = np.array([total // rows for total in totals], np.int64)
    rest = [total % rows for total in totals]
    covariances = _covariances(vectors, rows, middle, rest)
    values, directions = np.linalg.eigh(covariances)
    values, directions = values[::-1], directions[:, ::-1]
    kept = int((values > max(values[0], 0) * _LEAST_SHARE).sum())
    kept = min(kept, most)
    found = Whitening(rows, middle, np.array(rest, np.int64), values[:kept] / max(np.trace(covariances), 1e-300),
                      directions[:, :kept] / np.sqrt(values[:kept]))
    found.identity_error = _identity_error(vectors, found)
    return found


def _identity_error(vectors: DataFrame, found: Whitening) -> float:
    """How far the covariances of the whitened components are from the identity at most."""
    size = found.weights.shape[1]
    if not size:
        return 0.0

    def products(steps: np.ndarray) -> np.ndarray:
        values = found.centred(steps) @ found.weights
        return np.concatenate([values.sum(axis=0), (values.T @ values).ravel()])

    sums = np.array(_added_up(vectors, products, size + size * size, "double")) / found.rows
    covariances = sums[size:].reshape(size, size) - np.outer(sums[:size], sums[:size])
    return float(np.abs(covariances - np.eye(size)).max())


def whiten(vectors: DataFrame, found: Whitening) -> DataFrame:
    """(id, deviation, whitened) of all vectors.

    ``deviation`` is the squared distance from the mean in steps, times the squared number of rows: a whole
    number, or null beyond 38 digits. ``whitened`` lists the components.
    """
    def turn(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                steps = in_steps(part.column("vector"))
                near = steps - found.middle
                if int(np.abs(near).max(initial=0)) * found.rows >= 1 << 62:
                    near = near.astype(object)
                deviations = _sum_of_squares(near * found.rows - found.rest, 1)
                values = found.centred(steps) @ found.weights
                ends = pa.array((np.arange(len(values) + 1) * values.shape[1]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), _whole_numbers(deviations), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))],
                    names=["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(turn, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each embedding and component, with the share of variance and the measured error.

    ``deviation`` is null where it does not fit in 64 bits.
    """
    vectors, length = usable(read_parquet_table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    found = fit(vectors, length)
    if found is None:
        found = Whitening(1, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0)))
        vectors = vectors.limit(0)
    shares = F.array(*map(F.lit, found.explained.tolist())).cast("array<double>")
    rows = whiten(vectors, found).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(found.rows).cast("long").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
