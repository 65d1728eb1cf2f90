"""Reporting queries over the connection inventory and the activity log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope import schemas
from tenantscope.functions import contains_any, count_elements, is_nonempty
from tenantscope.operators.audit import external_access_events
from tenantscope.operators.merge import all_of


def cloud_connections(inventory: DataFrame) -> DataFrame:
    """Rows flagged as cloud connections (cloud false or NULL excluded), repeats kept."""
    return inventory.where(F.col("cloud"))


def connections_by_owner(inventory: DataFrame, user: str) -> DataFrame:
    """Rows whose owner list contains ``user`` (case-sensitive substring; NULL never matches)."""
    if not user:
        raise ValueError("user must be non-empty")
    return inventory.where(F.col("workspace_users").contains(user)).select(
        "connector", "target", "workspace_name", "item_name")


def connector_counts(inventory: DataFrame) -> DataFrame:
    return (inventory.groupBy("connector").agg(F.count(F.lit(1)).alias("connection_count"))
            .orderBy(F.col("connection_count").desc(), F.col("connector").asc_nulls_last()))


def owner_counts(inventory: DataFrame) -> DataFrame:
    """Per whole owner-list string: rows and exact distinct connectors, largest first."""
    return (inventory.where(F.col("workspace_users").isNotNull()).groupBy("workspace_users")
            .agg(F.count(F.lit(1)).alias("connection_count"),
                 F.count_distinct("connector").alias("unique_connectors"))
            .orderBy(F.col("connection_count").desc(), F.col("workspace_users").asc_nulls_last()))


def cloud_by_workspace(inventory: DataFrame) -> DataFrame:
    columns = ["connector", "target", "workspace_name", "workspace_users", "item_name"]
    order = ["workspace_name", "connector", "target", "workspace_users", "item_name"]
    return cloud_connections(inventory).select(*columns).orderBy(*[F.col(c).asc_nulls_last() for c in order])


def cloud_by_connector(inventory: DataFrame) -> DataFrame:
    columns = ["connector", "target", "workspace_name", "item_name", "item_type"]
    return cloud_connections(inventory).select(*columns).orderBy(*[F.col(c).asc_nulls_last() for c in columns])


def recently_modified(inventory: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` rows by modified-date text, descending (a top-k, not a full sort)."""
    return (inventory.where(F.col("item_modified_date").isNotNull())
            .select("item_name", "item_modified_by", "item_modified_date", "connector", "target")
            .orderBy(F.col("item_modified_date").desc(), F.col("item_name").asc_nulls_last(),
                     F.col("item_modified_by").asc_nulls_last(), F.col("connector").asc_nulls_last(),
                     F.col("target").asc_nulls_last())
            .limit(n))


def workspace_connection_rollup(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("connection_rows"),
        F.count_if(F.coalesce(F.col("cloud"), F.lit(False))).alias("cloud_rows"),
        F.count_if(F.col("connection_scope") == F.lit("OnPremViaGateway")).alias("onprem_rows"),
        F.count_distinct("connector").alias("distinct_connectors"),
        F.count_distinct("item_id").alias("item_count"),
    )


def connection_scope_by_item_type(inventory: DataFrame) -> DataFrame:
    counts = inventory.groupBy("item_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("cloud"), F.lit(False))).alias("cloud_rows"),
        F.count_if(F.col("connection_scope") == F.lit("OnPremViaGateway")).alias("onprem_rows"),
    )
    return counts.withColumn("cloud_share", F.col("cloud_rows").cast("double") / F.col("rows").cast("double"))


def connector_target_spread(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("connector").agg(
        F.count_distinct("target").alias("target_count"),
        F.count_distinct("workspace_id").alias("workspace_count"),
        F.count_distinct("item_id").alias("item_count"),
    )


def approx_workspaces_per_connector(inventory: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct workspaces per connector."""
    return inventory.groupBy("connector").agg(
        F.approx_count_distinct("workspace_id", relative_sd).cast("bigint").alias("workspace_estimate"))


def external_access_by_connector(events: DataFrame, inventory: DataFrame, **range_args) -> DataFrame:
    """Connectors behind items that external-access events touched: pairs and distinct actors.

    Events are first reduced to (item, actor, count), so a hot item costs one
    row per actor in the join; the inventory side is reduced to distinct
    (item, connector) pairs.
    """
    per_item_actor = (external_access_events(events, **range_args).where(F.col("ItemId").isNotNull())
                      .groupBy(F.col("ItemId").alias("item_id"), F.col("Actor").alias("actor"))
                      .agg(F.count(F.lit(1)).alias("n")))
    connectors = inventory.where(F.col("item_id").isNotNull()).select("item_id", "connector").distinct()
    pairs = per_item_actor.join(connectors, "item_id")
    return pairs.groupBy("connector").agg(
        F.sum("n").cast("bigint").alias("event_count"),
        F.count_distinct("actor").alias("distinct_actors"))


def external_access_by_owner(events: DataFrame, inventory: DataFrame, **range_args) -> DataFrame:
    """External-access events per owner-list string of the workspace they happened in."""
    per_workspace = (external_access_events(events, **range_args).where(F.col("WorkspaceId").isNotNull())
                     .groupBy(F.col("WorkspaceId").alias("workspace_id"))
                     .agg(F.count(F.lit(1)).alias("n")))
    owners = (inventory.where(F.col("workspace_users").isNotNull() & F.col("workspace_id").isNotNull())
              .select("workspace_id", F.col("workspace_users").alias("owners")).distinct())
    pairs = per_workspace.join(owners, "workspace_id")
    return pairs.groupBy("owners").agg(
        F.sum("n").cast("bigint").alias("event_count"),
        F.count_distinct("workspace_id").alias("workspace_count"))


def external_access_personal_workspaces(events: DataFrame, listing: DataFrame, **range_args) -> DataFrame:
    """External-access events in personal workspaces, per (workspace_id, Actor)."""
    personal = (listing.where(F.lower(F.col("type")) == F.lit("personalworkspace"))
                .select("workspace_id").distinct())
    counts = (external_access_events(events, **range_args).where(F.col("WorkspaceId").isNotNull())
              .groupBy(F.col("WorkspaceId").alias("workspace_id"), "Actor")
              .agg(F.count(F.lit(1)).alias("event_count")))
    return counts.join(personal, "workspace_id", "left_semi")


def relevant_tenant_settings(settings: DataFrame,
                             keywords: Iterable[str] = schemas.SETTING_KEYWORDS) -> DataFrame:
    """Settings whose name mentions a keyword; the highest position wins per exact name."""
    kept = settings.where(contains_any(F.col("setting_name"), keywords))
    latest = (kept.groupBy("setting_name")
              .agg(F.max_by(F.struct("enabled", "can_specify_security_groups", "enabled_security_groups"),
                            "position").alias("s")))
    enabled = F.coalesce(F.col("s.enabled"), F.lit(False))
    return latest.select(
        "setting_name",
        enabled.alias("enabled"),
        F.coalesce(F.col("s.can_specify_security_groups"), F.lit(False)).alias("can_specify_security_groups"),
        F.when(enabled, F.lit("ENABLED")).otherwise(F.lit("DISABLED")).alias("status"),
        count_elements(F.col("s.enabled_security_groups")).cast("bigint").alias("group_count"),
    )


def owner_external_exposure(events: DataFrame, inventory: DataFrame, **range_args) -> DataFrame:
    """External-access events per person named in a workspace owner list.

    Owner lists are split into people, so someone who owns several workspaces
    is counted once across them. Events are reduced to (workspace, actor,
    count) before the join, so a busy shared workspace costs one row per actor.
    """
    per_workspace_actor = (external_access_events(events, **range_args).where(F.col("WorkspaceId").isNotNull())
                           .groupBy(F.col("WorkspaceId").alias("workspace_id"), F.col("Actor").alias("actor"))
                           .agg(F.count(F.lit(1)).alias("n")))
    owners = (inventory.where(F.col("workspace_users").isNotNull() & F.col("workspace_id").isNotNull())
              .select("workspace_id", F.explode(F.split("workspace_users", ", ")).alias("owner"))
              .where(F.col("owner") != F.lit("")).distinct())
    pairs = per_workspace_actor.join(owners, "workspace_id")
    return pairs.groupBy("owner").agg(
        F.sum("n").cast("bigint").alias("event_count"),
        F.count_distinct("actor").alias("distinct_actors"),
        F.count_distinct("workspace_id").alias("workspace_count"))


def source_usage(inventory: DataFrame, activity: DataFrame) -> DataFrame:
    """Per data source of the inventory: its items and workspaces, and the events on those items.

    A source is a connector, server, database and endpoint (NULL equals NULL), of
    which one of the last three names it. Events are counted per item and actor
    before they meet the inventory, so a busy item or account costs one row each.
    """
    source = ["connector", "server", "database", "endpoint"]
    named = is_nonempty(F.col("server")) | is_nonempty(F.col("database")) | is_nonempty(F.col("endpoint"))
    rows = inventory.where(named)
    size = rows.groupBy(*source).agg(
        F.count_distinct("item_id").alias("item_count"), F.count_distinct("workspace_id").alias("workspace_count"))
    # Copies of an event are equal, so an event belongs to one item and one actor.
    events = activity.where(F.col("item_id").isNotNull()).groupBy(
        "item_id", F.trim(F.lower("actor")).alias("actor"),
    ).agg(F.count_distinct("event_id").alias("events"), F.max("event_time").alias("last_used"))
    use = rows.select(*source, "item_id").distinct().join(events, "item_id").groupBy(*source, "actor").agg(
        F.sum("events").alias("events"), F.max("last_used").alias("last_used"),
    ).groupBy(*source).agg(F.sum("events").alias("event_count"), F.count("actor").alias("actor_count"),
                           F.max("last_used").alias("last_used"))
    same = all_of([F.col(f"size.{c}").eqNullSafe(F.col(f"use.{c}")) for c in source])
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return size.alias("size").join(use.alias("use"), same, "left").select(
        *[F.col(f"size.{c}").alias(c) for c in source], "item_count", "workspace_count",
        zero("event_count"), zero("actor_count"), "last_used")
