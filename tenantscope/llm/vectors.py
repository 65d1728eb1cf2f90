"""Embedding vectors as tables of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of all rows whose vector is not null and holds finite numbers only, as doubles."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_column).alias("id"), vector.alias("vector")).where(finite)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def of_one_length(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """The vectors of the most frequent length (of equals the longest), that length, and how many there are."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length, count = found or (0, 0)
    return vectors.where(F.size("vector") == length), length, count
