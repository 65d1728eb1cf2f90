"""External-access audit over activity events in the report shape.

Input columns: Timestamp, Actor, Operation, WorkspaceId, ItemId. Operations,
actors and ids are compared exactly: case and spaces matter.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope import schemas
from tenantscope.functions import utc_instant


def filter_external_ops(events: DataFrame, operations: Iterable[str] = schemas.EXTERNAL_OPERATIONS) -> DataFrame:
    """Keep events whose Operation is exactly one of ``operations``."""
    return events.where(F.col("Operation").isin(list(operations)))


def filter_time_range(events: DataFrame, start: datetime | str = schemas.DEFAULT_AUDIT_START,
                      end: datetime | str = schemas.DEFAULT_AUDIT_END) -> DataFrame:
    """Keep events with ``start <= Timestamp <= end``; NULL times never match.

    The bounds are instants. Pass an end of day to cover a whole day.
    """
    return events.where(F.col("Timestamp").between(utc_instant(start), utc_instant(end)))


def external_access_events(events: DataFrame, start=schemas.DEFAULT_AUDIT_START, end=schemas.DEFAULT_AUDIT_END,
                           operations: Iterable[str] = schemas.EXTERNAL_OPERATIONS) -> DataFrame:
    """External-access events in the range, every matching row kept."""
    return filter_time_range(filter_external_ops(events, operations), start, end)


def detail_order() -> list:
    """Newest first, then Actor, Operation, WorkspaceId, ItemId ascending; NULLs last."""
    return [
        F.col("Timestamp").desc_nulls_last(),
        F.col("Actor").asc_nulls_last(),
        F.col("Operation").asc_nulls_last(),
        F.col("WorkspaceId").asc_nulls_last(),
        F.col("ItemId").asc_nulls_last(),
    ]


def external_access_detail(events: DataFrame, **range_args) -> DataFrame:
    """Matching events in the five report columns, newest first."""
    return external_access_events(events, **range_args).select(
        "Timestamp", "Actor", "Operation", "WorkspaceId", "ItemId").orderBy(*detail_order())


def audit_preview(events: DataFrame, n: int = 50, **range_args) -> DataFrame:
    """The first ``n`` detail rows (a top-k: each task keeps only its best ``n``)."""
    return external_access_detail(events, **range_args).limit(n)


def actor_operation_counts(matching: DataFrame) -> DataFrame:
    """Pre-aggregate matching events to (Actor, Operation, n).

    Both report summaries are sums over this, so a saved run scans the log once.
    """
    return matching.groupBy("Actor", "Operation").agg(F.count(F.lit(1)).alias("n"))


def actor_summary_from_counts(counts: DataFrame) -> DataFrame:
    """ActorSummary: events with a non-NULL operation per actor; NULL actors form one group."""
    return counts.groupBy("Actor").agg(
        F.sum(F.when(F.col("Operation").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("ExternalAccessCount"))


def operation_summary_from_counts(counts: DataFrame) -> DataFrame:
    """OperationSummary: events with a non-NULL actor per operation (0 when all are NULL)."""
    return counts.groupBy("Operation").agg(
        F.sum(F.when(F.col("Actor").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("AccessCount"))


def actor_summary(events: DataFrame, **range_args) -> DataFrame:
    return external_access_events(events, **range_args).groupBy("Actor").agg(
        F.count("Operation").alias("ExternalAccessCount"))


def operation_summary(events: DataFrame, **range_args) -> DataFrame:
    return external_access_events(events, **range_args).groupBy("Operation").agg(
        F.count("Actor").alias("AccessCount"))


def actor_ranking(events: DataFrame, **range_args) -> DataFrame:
    """Events per actor (NULL actors together), largest first."""
    return (external_access_events(events, **range_args).groupBy("Actor")
            .agg(F.count(F.lit(1)).alias("ExternalAccessCount"))
            .orderBy(F.col("ExternalAccessCount").desc(), F.col("Actor").asc_nulls_last()))


def operation_ranking(events: DataFrame, **range_args) -> DataFrame:
    """Events per operation, NULL actors included, largest first."""
    return (external_access_events(events, **range_args).groupBy("Operation")
            .agg(F.count(F.lit(1)).alias("AccessCount"))
            .orderBy(F.col("AccessCount").desc(), F.col("Operation").asc_nulls_last()))


def dedupe_events(log: DataFrame) -> DataFrame:
    """One row per event_id. Copies of an event are identical, so any copy is kept.

    Comparing whole rows keeps this a hash aggregate, which collapses repeated
    exports before the shuffle and sorts nothing.
    """
    return log.distinct()


def approx_distinct_actors(log: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL actors per non-NULL operation."""
    return (log.where(F.col("operation").isNotNull())
            .groupBy(F.col("operation").alias("Operation"))
            .agg(F.approx_count_distinct("actor", relative_sd).cast("bigint").alias("distinct_actors")))


def actor_activity_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5/0.9/0.99 quantiles of events per actor, plus the exact actor count.

    Per-actor counts are exact (a partial aggregate per actor); the quantiles
    come from a mergeable sketch whose rank error is about 1/accuracy.
    """
    per_actor = log.where(F.col("actor").isNotNull()).groupBy("actor").agg(F.count(F.lit(1)).alias("n"))
    quantiles = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_actor.agg(quantiles.alias("q"), F.count(F.lit(1)).alias("actors")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("actors").cast("bigint").alias("actors"),
    )


def actor_first_external_access(log: DataFrame,
                                operations: Iterable[str] = schemas.EXTERNAL_OPERATIONS) -> DataFrame:
    """First and last external-access time and distinct operations per actor, over the whole log."""
    return (log.where(F.col("operation").isin(list(operations)) & F.col("event_time").isNotNull()
                      & F.col("actor").isNotNull())
            .groupBy(F.col("actor").alias("Actor"))
            .agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                 F.count_distinct("operation").alias("operations")))
