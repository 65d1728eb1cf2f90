"""External-access audit jobs and activity-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantscope.operators import audit, reports
from tenantscope.session import new_run_dir
from tenantscope.sinks.publish import VersionedTable, publish
from tenantscope.sources import activity, tables
from tenantscope.sources.inventory import load_inventory_path

# Matching rows of the audit, shared by the reference SQL below.
_EXTERNAL_FILTER = """
  operation IN ('AcceptExternalDataShare', 'AddExternalResource', 'AddLinkToExternalResource',
                'AnalyzedByExternalApplication')
  AND event_time BETWEEN TIMESTAMPTZ '2025-11-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-02 00:00:00+00'
"""

ACTIVITY_LOG_LOAD_SQL = """
SELECT event_time AS "Timestamp", actor AS "Actor", operation AS "Operation",
       workspace_id AS "WorkspaceId", item_id AS "ItemId"
FROM activity_log
"""

EXTERNAL_ACCESS_DETAIL_SQL = f"""
SELECT event_time AS "Timestamp", actor AS "Actor", operation AS "Operation",
       workspace_id AS "WorkspaceId", item_id AS "ItemId"
FROM activity_log WHERE {_EXTERNAL_FILTER}
ORDER BY 1 DESC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST, 4 ASC NULLS LAST, 5 ASC NULLS LAST
"""

AUDIT_PREVIEW_SQL = EXTERNAL_ACCESS_DETAIL_SQL + "LIMIT 50\n"

ACTOR_SUMMARY_SQL = f"""
SELECT actor AS "Actor", count(operation) AS "ExternalAccessCount"
FROM activity_log WHERE {_EXTERNAL_FILTER} GROUP BY actor
"""

OPERATION_SUMMARY_SQL = f"""
SELECT operation AS "Operation", count(actor) AS "AccessCount"
FROM activity_log WHERE {_EXTERNAL_FILTER} GROUP BY operation
"""

ACTOR_RANKING_SQL = f"""
SELECT actor AS "Actor", count(*) AS "ExternalAccessCount"
FROM activity_log WHERE {_EXTERNAL_FILTER} GROUP BY actor
ORDER BY 2 DESC, 1 ASC NULLS LAST
"""

OPERATION_RANKING_SQL = f"""
SELECT operation AS "Operation", count(*) AS "AccessCount"
FROM activity_log WHERE {_EXTERNAL_FILTER} GROUP BY operation
ORDER BY 2 DESC, 1 ASC
"""

EXTERNAL_ACCESS_AUDIT_SQL = f"""
SELECT event_time AS "Timestamp", actor AS "Actor", operation AS "Operation",
       workspace_id AS "WorkspaceId", item_id AS "ItemId"
FROM activity_log WHERE {_EXTERNAL_FILTER}
"""

ACTIVITY_LOG_DEDUPE_SQL = """
SELECT DISTINCT event_id, event_time, actor, operation, workspace_id, item_id, item_name, is_success, ingested_at
FROM activity_log
"""

ACTOR_FIRST_EXTERNAL_ACCESS_SQL = """
SELECT actor AS "Actor", min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT operation) AS operations
FROM activity_log
WHERE operation IN ('AcceptExternalDataShare', 'AddExternalResource', 'AddLinkToExternalResource',
                    'AnalyzedByExternalApplication')
  AND event_time IS NOT NULL AND actor IS NOT NULL
GROUP BY actor
"""

EXTERNAL_ACCESS_BY_CONNECTOR_SQL = f"""
WITH ev AS (SELECT actor, item_id FROM activity_log WHERE {_EXTERNAL_FILTER} AND item_id IS NOT NULL),
     conn AS (SELECT DISTINCT item_id, connector FROM connection_inventory WHERE item_id IS NOT NULL)
SELECT conn.connector, count(*) AS event_count, count(DISTINCT ev.actor) AS distinct_actors
FROM ev JOIN conn ON ev.item_id = conn.item_id
GROUP BY conn.connector
"""

EXTERNAL_ACCESS_BY_OWNER_SQL = f"""
WITH ev AS (SELECT workspace_id FROM activity_log WHERE {_EXTERNAL_FILTER} AND workspace_id IS NOT NULL),
     own AS (SELECT DISTINCT workspace_id, workspace_users AS owners FROM connection_inventory
             WHERE workspace_users IS NOT NULL AND workspace_id IS NOT NULL)
SELECT own.owners, count(*) AS event_count, count(DISTINCT ev.workspace_id) AS workspace_count
FROM ev JOIN own ON ev.workspace_id = own.workspace_id
GROUP BY own.owners
"""

EXTERNAL_ACCESS_PERSONAL_WORKSPACES_SQL = f"""
SELECT workspace_id, actor AS "Actor", count(*) AS event_count
FROM activity_log
WHERE {_EXTERNAL_FILTER}
  AND workspace_id IN (SELECT workspace_id FROM workspace_listing WHERE lower(type) = 'personalworkspace')
GROUP BY workspace_id, actor
"""


OWNER_EXTERNAL_EXPOSURE_SQL = f"""
WITH ev AS (SELECT workspace_id, actor FROM activity_log WHERE {_EXTERNAL_FILTER} AND workspace_id IS NOT NULL),
     own AS (SELECT DISTINCT workspace_id, unnest(string_split(workspace_users, ', ')) AS owner
             FROM connection_inventory WHERE workspace_users IS NOT NULL AND workspace_id IS NOT NULL),
     people AS (SELECT DISTINCT workspace_id, owner FROM own WHERE owner <> '')
SELECT people.owner, count(*) AS event_count, count(DISTINCT ev.actor) AS distinct_actors,
       count(DISTINCT ev.workspace_id) AS workspace_count
FROM ev JOIN people ON ev.workspace_id = people.workspace_id
GROUP BY people.owner
"""


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.as_report_events(tables.activity_log(spark, source_dir))


def activity_log_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The activity log in the report's five columns, every row kept."""
    return activity.load_activity_log(spark, tables.table_path(source_dir, "activity_log"), "parquet")


def external_access_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.external_access_detail(_events(spark, source_dir))


def audit_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.audit_preview(_events(spark, source_dir))


def actor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.actor_summary(_events(spark, source_dir))


def operation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.operation_summary(_events(spark, source_dir))


def actor_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.actor_ranking(_events(spark, source_dir))


def operation_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.operation_ranking(_events(spark, source_dir))


def run_external_access_audit(spark: SparkSession, events: DataFrame, output_root: str,
                              start=None, end=None, actor_table: str = "ActorSummary",
                              operation_table: str = "OperationSummary") -> DataFrame:
    """The audit job: filter, publish both summaries (replacing earlier contents), register them.

    Both summaries come from one (Actor, Operation) pre-aggregate, persisted
    while the two tables are written so the log is scanned once. An empty match
    still replaces both tables with zero rows. Returns the matching detail rows.
    """
    range_args = {k: v for k, v in (("start", start), ("end", end)) if v is not None}
    matching = audit.external_access_events(events, **range_args).select(
        "Timestamp", "Actor", "Operation", "WorkspaceId", "ItemId")
    counts = audit.actor_operation_counts(matching).persist()
    try:
        publish(spark, audit.actor_summary_from_counts(counts),
                VersionedTable(f"{output_root}/actor_summary", actor_table), allow_empty=True)
        publish(spark, audit.operation_summary_from_counts(counts),
                VersionedTable(f"{output_root}/operation_summary", operation_table), allow_empty=True)
    finally:
        counts.unpersist()
    return matching


def external_access_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_external_access_audit(spark, _events(spark, source_dir), new_run_dir(spark, "external_access_audit"))


def activity_log_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.dedupe_events(tables.activity_log(spark, source_dir))


def approx_distinct_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.approx_distinct_actors(tables.activity_log(spark, source_dir))


def actor_activity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.actor_activity_quantiles(tables.activity_log(spark, source_dir))


def actor_first_external_access(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.actor_first_external_access(tables.activity_log(spark, source_dir))


def _inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_inventory_path(spark, tables.connection_inventory_path(source_dir))


def external_access_by_connector(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.external_access_by_connector(_events(spark, source_dir), _inventory(spark, source_dir))


def external_access_by_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.external_access_by_owner(_events(spark, source_dir), _inventory(spark, source_dir))


def external_access_personal_workspaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.external_access_personal_workspaces(
        _events(spark, source_dir), tables.workspace_listing(spark, source_dir))


def owner_external_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """External-access events in the workspaces each listed owner owns."""
    return reports.owner_external_exposure(_events(spark, source_dir), _inventory(spark, source_dir))
