"""Deduplication and merging of connection rows on the six-column connection key.

The key is (workspace_id, item_id, connector, server, database, endpoint) and
NULL equals NULL in it; grouping gives exactly that. Survivors are chosen with
``max(struct(rank..., row))``, an aggregate that runs map-side before the key
shuffle, so a connection repeated in many payloads, or a hot key holding a large
share of the rows, is collapsed per task before anything moves.

Survivor order: rows from the newer source first, then the later-landed payload,
then the remaining values, so every choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope import schemas
from tenantscope.sources.inventory import conform_inventory

KEY = list(schemas.CONNECTION_KEY)
_VALUE_COLUMNS = [c for c in schemas.INVENTORY_COLUMNS if c not in schemas.CONNECTION_KEY]


def _ranked(rows: DataFrame, source_rank: int) -> DataFrame:
    """Inventory columns plus a rank struct (source, landed_at, file_path, root_index)."""
    present = set(rows.columns)

    def opt(name: str, default: Column) -> Column:
        return F.col(name) if name in present else default

    rank = F.struct(
        F.lit(source_rank).alias("source"),
        opt("landed_at", F.lit(None).cast("timestamp")).alias("landed_at"),
        opt("file_path", F.lit(None).cast("string")).alias("file_path"),
        opt("root_index", F.lit(None).cast("int")).alias("root_index"),
    )
    return conform_inventory(rows.withColumn("_rank", rank), keep=("_rank",))


def _survivors(ranked: DataFrame) -> DataFrame:
    best = F.max(F.struct(F.col("_rank"), F.struct(*[F.col(c) for c in _VALUE_COLUMNS]).alias("v")))
    return (ranked.groupBy(*KEY).agg(best.alias("_best"))
            .select(*[F.col(c) for c in KEY], *[F.col(f"_best.v.{c}").alias(c) for c in _VALUE_COLUMNS])
            .select(*schemas.INVENTORY_COLUMNS))


def dedupe_connections(rows: DataFrame) -> DataFrame:
    """One row per connection key; the survivor is the latest-landed row, then by values."""
    return _survivors(_ranked(rows, 1))


def merge_connections(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Union by name (missing old columns read NULL), then one row per key.

    A key present in ``new`` takes all its values from one new row (the
    latest-landed one); a key only in ``existing`` keeps one of its rows.
    Nothing is deleted, and merging the same rows twice changes nothing.
    """
    return _survivors(_ranked(existing, 0).unionByName(_ranked(new, 1)))


def connection_keys(rows: DataFrame) -> DataFrame:
    return rows.select(*KEY).distinct()


def all_of(conditions: list[Column]) -> Column:
    """AND of all conditions."""
    result = conditions[0]
    for condition in conditions[1:]:
        result = result & condition
    return result


def keys_absent_from(rows: DataFrame, reference: DataFrame) -> DataFrame:
    """Distinct keys of ``rows`` that match no row of ``reference`` (NULL equals NULL)."""
    left = connection_keys(rows).alias("l")
    right = connection_keys(reference).alias("r")
    condition = all_of([F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in KEY])
    return left.join(right, condition, "left_anti").select(*[F.col(f"l.{c}").alias(c) for c in KEY])
