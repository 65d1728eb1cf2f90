"""Workspace listings landed as JSON responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.functions import as_array, is_object, vtext
from tenantscope.functions.variant import repeated_keys_allowed


def read_listing_json(spark: SparkSession, path: str, top: int | None = None) -> DataFrame:
    """Workspaces of listing responses shaped as a bare array, ``{"workspaces": [...]}`` or ``{"value": [...]}``.

    Non-object entries are dropped. Times without a zone are UTC. Each response file is one document; with
    ``top`` only the first ``top`` workspaces by id are kept (a listing cap).
    The result has the listing table's columns, ready for the listing operators.
    """
    with repeated_keys_allowed(spark):
        docs = spark.read.format("text").option("wholetext", True).load(path).select(
            F.try_parse_json("value").alias("doc"))
    entries = F.coalesce(as_array(F.col("doc")), as_array(F.col("doc"), "$.workspaces"),
                         as_array(F.col("doc"), "$.value"))
    modified = F.trim(vtext(F.col("w"), "$.modifiedDateTime"))
    rows = docs.select(F.explode(entries).alias("w")).where(is_object(F.col("w"))).select(
        vtext(F.col("w"), "$.id").alias("workspace_id"),
        vtext(F.col("w"), "$.name").alias("name"),
        vtext(F.col("w"), "$.type").alias("type"),
        vtext(F.col("w"), "$.state").alias("state"),
        vtext(F.col("w"), "$.capacityId").alias("capacity_id"),
        F.try_to_timestamp(F.when(modified.rlike(r"(Z|[+-]\d\d:?\d\d)$"), modified).otherwise(
            F.concat(modified, F.lit("Z")))).alias("modified_at"),
    )
    if top is not None:
        rows = rows.orderBy(F.col("workspace_id").asc_nulls_last()).limit(top)
    return rows
