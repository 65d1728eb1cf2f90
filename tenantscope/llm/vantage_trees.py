"""Nearest neighbours by inner product, with one vantage-point tree for each shard of the vectors.

Within a shard, vectors get one more component that makes all of them equally long.
The nearest by distance are then those of the largest inner product, and the
triangle inequality bounds how near the vectors of a branch can be to a query. A
branch is skipped if ``factor`` times that bound is beyond the query's nearest so
far. With a factor of one nothing near is ever missed; a larger one skips more.

Every shard answers every query, in blocks of bounded size, and the nearest of all
shards are put together. Scores are sums of products in double precision, in the
order of the components, so equal vectors score the same wherever they are.

Vectors that are null or zero or hold null or non-finite numbers take no part, nor do
those of another length than most. Rows without an id are left out. Of rows with
the same id one counts, the one with the smallest vector. A query's own id is never
among its neighbours. Ties go to the smaller id. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantscope.llm.vectors import finite_vectors, matrix, of_one_length
from tenantscope.sources.tables import read_parquet_table

NEIGHBOURS = 20
FACTOR = 4.0
SHARD_NUMBERS = 1 << 22  # components of all vectors in a shard
SHARD_ROWS = 1 << 11  # a shard has at least so many vectors before there is one for each core
TASK_QUERIES = 1 << 17  # queries that one task answers from its shard
_LEAF = 256
_BLOCK = 1024


class Nearest:
    """The best neighbours so far of a block of queries, best first."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, most: int):
        self.queries, self.own, self.most = queries, own, most
        self.squares = (queries * queries).sum(axis=1)
        self.scores = np.full((len(queries), most), -np.inf)
        self.ids = np.full((len(queries), most), np.iinfo(np.int64).max)

    def offer(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray, slack: np.ndarray) -> None:
        """Let some queries choose among vectors."""
        near = self.queries[active] @ vectors.T
        near[self.own[active][:, None] == ids] = -np.inf
        least = self.scores[active, -1]
        if len(ids) > self.most:
            least = np.maximum(least, np.partition(near, -self.most, axis=1)[:, -self.most])
        # The product above may differ in its last digits from the score, which is added up in order.
        row, column = np.nonzero((near >= (least - slack[active])[:, None]) & (near > -np.inf))
        if not len(row):
            return
        scores = np.zeros(len(row))
        for left, right in zip(self.queries.T, vectors.T):
            scores += left[active[row]] * right[column]
        changed = np.unique(row)
        rows = np.concatenate([active[row], np.repeat(active[changed], self.most)])
        scores = np.concatenate([scores, self.scores[active[changed]].ravel()])
        found = np.concatenate([ids[column], self.ids[active[changed]].ravel()])
        order = np.lexsort((found, -scores, rows))
        rows, scores, found = rows[order], scores[order], found[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = rank < self.most
        self.scores[rows[kept], rank[kept]] = scores[kept]
        self.ids[rows[kept], rank[kept]] = found[kept]


class VantageTree:
    """A balanced tree: each node parts its vectors into those near a vantage point and the others."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = (vectors * vectors).sum(axis=1)
        self.square = float(squares.max(initial=0.0))  # the squared length of all vectors with their added component
        self.nodes: list[tuple] = []
        self.leaves: list[tuple[np.ndarray, np.ndarray]] = []
        lifted = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.root = self._grow(ids, lifted)

    def _grow(self, ids: np.ndarray, lifted: np.ndarray) -> int:
        """Add a node with all below it. Leaves are numbered from -1 down."""
        if len(ids) <= _LEAF:
            self.leaves.append((ids, np.ascontiguousarray(lifted[:, :-1])))
            return -len(self.leaves)
        # Vectors far from others part the rest more evenly than central ones.
        point = lifted[np.argmin(lifted @ lifted[0])]
        away = np.sqrt(np.maximum(2 * self.square - 2 * lifted @ point, 0))
        order = np.argsort(away, kind="stable")
        place, half = len(self.nodes), len(ids) // 2
        self.nodes.append(())
        self.nodes[place] = point[:-1], [(self._grow(ids[side], lifted[side]), away[side[0]], away[side[-1]])
                                         for side in (order[:half], order[half:])]
        return place

    def search(self, best: Nearest, factor: float) -> None:
        """Offer each query the leaf that it belongs to, then all that may hold something nearer."""
        span = best.squares + self.square
        homes = np.zeros(len(span), np.int64)
        self._find_homes(self.root, np.arange(len(span)), best, homes)
        slack = 1e-12 * span
        for leaf in np.unique(homes):
            best.offer(np.flatnonzero(homes == leaf), *self.leaves[-leaf - 1], slack)
        self._visit(self.root, np.arange(len(span)), best, factor, homes, slack)

    def _away(self, point: np.ndarray, active: np.ndarray, best: Nearest) -> np.ndarray:
        """Distances of queries from a vantage point."""
        return np.sqrt(np.maximum(best.squares[active] + self.square - 2 * best.queries[active] @ point, 0))

    def _find_homes(self, node: int, active: np.ndarray, best: Nearest, homes: np.ndarray) -> None:
        if node < 0 or not len(active):
            homes[active] = node
            return
        point, ((near, _, end), (far, start, _)) = self.nodes[node]
        inside = self._away(point, active, best) <= (end + start) / 2
        self._find_homes(near, active[inside], best, homes)
        self._find_homes(far, active[~inside], best, homes)

    def _visit(self, node: int, active: np.ndarray, best: Nearest, factor: float, homes: np.ndarray,
               slack: np.ndarray) -> None:
        if node < 0:
            active = active[homes[active] != node]
            if len(active):
                best.offer(active, *self.leaves[-node - 1], slack)
            return
        point, sides = self.nodes[node]
        away = self._away(point, active, best)
        # Distances are roots, so their rounding errors are much larger than those of scores.
        error = 1e-7 * np.sqrt(best.squares[active] + self.square)
        for child, low, high in sides:
            reach = np.sqrt(np.maximum(best.squares[active] + self.square - 2 * best.scores[active, -1], 0))
            open_ = factor * (np.maximum(low - away, away - high) - error) <= reach
            if open_.any():
                self._visit(child, active[open_], best, factor, homes, slack)


def distinct_vectors(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors by id, without those that can be in no result.

    Of rows with one id the first stays. Of equal vectors only the ``most`` + 1 smallest ids can be among the
    nearest of any query, as ties go to the smaller id and a query leaves out no more than its own.
    """
    ids, first = np.unique(ids, return_index=True)
    vectors = vectors[first]
    lines = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, same = np.unique(lines, return_inverse=True)
    order = np.argsort(same, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids)) - np.searchsorted(same[order], same[order])
    return ids[rank <= most], vectors[rank <= most]


def _answers(batches: Iterator[pa.RecordBatch], most: int, factor: float) -> Iterator[pa.RecordBatch]:
    """Build a tree from a task's vectors, which come first, and look up the queries that follow."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    tree = None
    for batch in batches:
        ids = batch.column("id").to_numpy()
        vectors = matrix(batch.column("vector"))
        asked = int(np.searchsorted(batch.column("is_query").to_numpy(zero_copy_only=False), True))
        if asked:
            parts.append((ids[:asked], vectors[:asked]))
        if asked == len(ids) or not parts and tree is None:
            continue
        if tree is None:
            tree = VantageTree(*distinct_vectors(*map(np.concatenate, zip(*parts)), most))
            parts.clear()
        for start in range(asked, len(ids), _BLOCK):
            own = ids[start:start + _BLOCK]
            best = Nearest(vectors[start:start + _BLOCK], own, most)
            tree.search(best, factor)
            row, rank = np.nonzero(best.scores > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[row]), pa.array(best.ids[row, rank]), pa.array(best.scores[row, rank])],
                names=["query_id", "id", "score"])


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, length: int, count: int,
            most: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """(query_id, rank, id, score) of the ``most`` nearest of ``count`` vectors (id, vector) to each query (id, vector).

    ``length`` is that of all vectors.
    """
    shards = max(1, -(-count * length // SHARD_NUMBERS),
                 min(2 * spark.sparkContext.defaultParallelism, count // SHARD_ROWS))
    asked = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    turns = -(-asked.count() // TASK_QUERIES) or 1
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    place = lambda size: F.pmod(F.xxhash64("id"), F.lit(size)).cast("int")
    held = vectors.select("id", "vector", F.lit(False).alias("is_query"), place(shards).alias("shard"),
                          every(turns).alias("turn"))
    asked = asked.select("id", "vector", F.lit(True).alias("is_query"), every(shards).alias("shard"),
                         place(turns).alias("turn"))
    dealt = held.unionByName(asked).repartitionById(shards * turns, (F.col("shard") * turns + F.col("turn")).cast("int"))
    found = dealt.sortWithinPartitions("is_query", "id", "vector").select("id", "vector", "is_query").mapInArrow(
        lambda batches: _answers(batches, most, factor), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "query_id", "rank", "id", "score")


def usable(rows: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int, int]:
    """(id, vector) of the rows that take part, the length of their vectors and their number."""
    vectors = finite_vectors(rows, id_column, vector_column).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
    return of_one_length(vectors.withColumn("id", F.col("id").cast("long")))


def embedding_neighbours(spark: SparkSession, source_dir: str, factor: float = FACTOR) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors, length, count = usable(read_parquet_table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    found = nearest(spark, vectors, vectors.where(F.col("id") % 20 == 0), length, count, factor=factor)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
