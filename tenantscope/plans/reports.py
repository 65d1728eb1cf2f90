"""Reports over the connection inventory, the workspace listing and tenant settings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.functions import lookback_cutoff
from tenantscope.operators import reports, workspaces
from tenantscope.sources import tables
from tenantscope.sources.inventory import load_inventory_path

CLOUD_CONNECTIONS_SQL = "SELECT * FROM connection_inventory WHERE cloud"

# The owner searched for by default: the first name in the smallest owner list.
DEFAULT_OWNER_SQL = "(SELECT split_part(min(workspace_users), ', ', 1) FROM connection_inventory)"

CONNECTIONS_BY_OWNER_SQL = f"""
SELECT connector, target, workspace_name, item_name FROM connection_inventory
WHERE contains(workspace_users, {DEFAULT_OWNER_SQL})
"""

CONNECTOR_COUNTS_SQL = """
SELECT connector, count(*) AS connection_count FROM connection_inventory
GROUP BY connector ORDER BY 2 DESC, 1 ASC
"""

OWNER_COUNTS_SQL = """
SELECT workspace_users, count(*) AS connection_count, count(DISTINCT connector) AS unique_connectors
FROM connection_inventory WHERE workspace_users IS NOT NULL
GROUP BY workspace_users ORDER BY 2 DESC, 1 ASC
"""

CLOUD_BY_WORKSPACE_SQL = """
SELECT connector, target, workspace_name, workspace_users, item_name FROM connection_inventory WHERE cloud
ORDER BY workspace_name ASC NULLS LAST, connector ASC NULLS LAST, target ASC NULLS LAST,
         workspace_users ASC NULLS LAST, item_name ASC NULLS LAST
"""

CLOUD_BY_CONNECTOR_SQL = """
SELECT connector, target, workspace_name, item_name, item_type FROM connection_inventory WHERE cloud
ORDER BY connector ASC NULLS LAST, target ASC NULLS LAST, workspace_name ASC NULLS LAST,
         item_name ASC NULLS LAST, item_type ASC NULLS LAST
"""

RECENTLY_MODIFIED_SQL = """
SELECT item_name, item_modified_by, item_modified_date, connector, target FROM connection_inventory
WHERE item_modified_date IS NOT NULL
ORDER BY item_modified_date DESC, item_name ASC NULLS LAST, item_modified_by ASC NULLS LAST,
         connector ASC NULLS LAST, target ASC NULLS LAST
LIMIT 20
"""

WORKSPACE_CONNECTION_ROLLUP_SQL = """
SELECT workspace_id, count(*) AS connection_rows, count(*) FILTER (WHERE cloud) AS cloud_rows,
       count(*) FILTER (WHERE connection_scope = 'OnPremViaGateway') AS onprem_rows,
       count(DISTINCT connector) AS distinct_connectors, count(DISTINCT item_id) AS item_count
FROM connection_inventory GROUP BY workspace_id
"""

CONNECTION_SCOPE_BY_ITEM_TYPE_SQL = """
SELECT item_type, count(*) AS rows, count(*) FILTER (WHERE cloud) AS cloud_rows,
       count(*) FILTER (WHERE connection_scope = 'OnPremViaGateway') AS onprem_rows,
       CAST(count(*) FILTER (WHERE cloud) AS DOUBLE) / count(*) AS cloud_share
FROM connection_inventory GROUP BY item_type
"""

CONNECTOR_TARGET_SPREAD_SQL = """
SELECT connector, count(DISTINCT target) AS target_count, count(DISTINCT workspace_id) AS workspace_count,
       count(DISTINCT item_id) AS item_count
FROM connection_inventory GROUP BY connector
"""

INVENTORY_LOAD_SQL = """
SELECT workspace_id, workspace_name, workspace_kind, workspace_users, item_id, item_name, item_type,
       item_creator, item_modified_by, item_modified_date, connector, target, server, database, endpoint,
       connection_scope, cloud, generation
FROM connection_inventory
"""

WORKSPACE_LISTING_LOAD_SQL = """
SELECT workspace_id, coalesce(name, '') AS workspace_name,
       coalesce(nullif(lower(type), ''), 'unknown') AS workspace_kind, state, modified_at
FROM (SELECT DISTINCT workspace_id, name, type, state, modified_at FROM workspace_listing
      WHERE workspace_id IS NOT NULL AND workspace_id <> '')
"""

# Cutoff used by default: 24 hours before the latest landed scan, cut to whole seconds.
CHANGED_WORKSPACES_SQL = """
SELECT DISTINCT workspace_id FROM workspace_listing
WHERE workspace_id IS NOT NULL AND workspace_id <> ''
  AND modified_at >= (SELECT date_trunc('second', max(landed_at) - INTERVAL 24 HOUR) FROM scan_files)
"""

RELEVANT_TENANT_SETTINGS_SQL = """
SELECT setting_name, coalesce(enabled, false) AS enabled,
       coalesce(can_specify_security_groups, false) AS can_specify_security_groups,
       CASE WHEN coalesce(enabled, false) THEN 'ENABLED' ELSE 'DISABLED' END AS status,
       CAST(coalesce(len(enabled_security_groups), 0) AS BIGINT) AS group_count
FROM (SELECT *, row_number() OVER (PARTITION BY setting_name ORDER BY position DESC) AS rn
      FROM tenant_settings
      WHERE lower(setting_name) LIKE '%metadata%' OR lower(setting_name) LIKE '%scan%'
         OR lower(setting_name) LIKE '%admin%' OR lower(setting_name) LIKE '%api%')
WHERE rn = 1
"""

SOURCE_USAGE_SQL = """
WITH rows AS (
  SELECT * FROM connection_inventory
  WHERE coalesce(server, '') <> '' OR coalesce(database, '') <> '' OR coalesce(endpoint, '') <> ''
)
SELECT r.connector, r.server, r.database, r.endpoint,
       count(DISTINCT r.item_id) AS item_count, count(DISTINCT r.workspace_id) AS workspace_count,
       count(DISTINCT a.event_id) AS event_count, count(DISTINCT trim(lower(a.actor))) AS actor_count,
       max(a.event_time) AS last_used
FROM rows r LEFT JOIN activity_log a ON a.item_id = r.item_id
GROUP BY 1, 2, 3, 4
"""

# Each listing against the one before it; column values are compared as sets, in which NULL is a value.
LISTING_CHANGES_SQL = """
WITH listings AS (
  SELECT listed_at, lag(listed_at) OVER (ORDER BY listed_at) AS before
  FROM (SELECT DISTINCT listed_at FROM listing_history)
), states AS (
  SELECT listed_at, workspace_id,
         list_sort(list(DISTINCT coalesce('=' || capacity_id, ''))) AS capacity_id,
         list_sort(list(DISTINCT coalesce('=' || modified_at, ''))) AS modified_at,
         list_sort(list(DISTINCT coalesce('=' || name, ''))) AS name,
         list_sort(list(DISTINCT coalesce('=' || state, ''))) AS state,
         list_sort(list(DISTINCT coalesce('=' || type, ''))) AS type
  FROM listing_history WHERE workspace_id <> '' GROUP BY 1, 2
), old AS (SELECT l.listed_at AS at, s.* FROM states s JOIN listings l ON l.before = s.listed_at
), new AS (SELECT s.listed_at AS at, s.* FROM states s JOIN listings l ON l.listed_at = s.listed_at AND l.before IS NOT NULL
), compared AS (
  SELECT coalesce(new.at, old.at) AS listed_at, coalesce(new.workspace_id, old.workspace_id) AS workspace_id,
         CASE WHEN old.at IS NULL THEN 'added' WHEN new.at IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([CASE WHEN old.capacity_id <> new.capacity_id THEN 'capacity_id' END,
                      CASE WHEN old.modified_at <> new.modified_at THEN 'modified_at' END,
                      CASE WHEN old.name <> new.name THEN 'name' END,
                      CASE WHEN old.state <> new.state THEN 'state' END,
                      CASE WHEN old.type <> new.type THEN 'type' END], lambda c: c IS NOT NULL) AS changed_columns
  FROM old FULL JOIN new ON old.at = new.at AND old.workspace_id = new.workspace_id
)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
"""


def _inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_inventory_path(spark, tables.connection_inventory_path(source_dir))


def inventory_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored inventory in its 18-column shape; an absent table reads as empty."""
    return _inventory(spark, source_dir)


def cloud_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cloud_connections(_inventory(spark, source_dir))


def default_owner(inventory: DataFrame) -> str | None:
    """The first name in the smallest owner list: a sample owner to search for."""
    row = inventory.agg(F.split(F.min("workspace_users"), ", ").getItem(0).alias("u")).first()
    return row["u"] if row else None


def connections_by_owner(spark: SparkSession, source_dir: str, user: str | None = None) -> DataFrame:
    inventory = _inventory(spark, source_dir)
    return reports.connections_by_owner(inventory, user or default_owner(inventory) or "?")


def connector_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.connector_counts(_inventory(spark, source_dir))


def owner_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.owner_counts(_inventory(spark, source_dir))


def cloud_by_workspace(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cloud_by_workspace(_inventory(spark, source_dir))


def cloud_by_connector(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cloud_by_connector(_inventory(spark, source_dir))


def recently_modified(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.recently_modified(_inventory(spark, source_dir))


def workspace_connection_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.workspace_connection_rollup(_inventory(spark, source_dir))


def connection_scope_by_item_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.connection_scope_by_item_type(_inventory(spark, source_dir))


def connector_target_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.connector_target_spread(_inventory(spark, source_dir))


def approx_workspaces_per_connector(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_workspaces_per_connector(_inventory(spark, source_dir))


def workspace_listing_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return workspaces.normalize_listing(tables.workspace_listing(spark, source_dir))


def latest_landing(spark: SparkSession, source_dir: str) -> datetime:
    """When the latest scan file landed: the reference 'now' for default lookbacks."""
    return tables.scan_files(spark, source_dir).agg(F.max("landed_at").alias("t")).first()["t"]


def changed_workspaces(spark: SparkSession, source_dir: str, now: datetime | None = None,
                       hours: float | None = None, days: float | None = None,
                       include_personal: bool = True) -> DataFrame:
    """Workspaces changed since ``now`` minus the lookback (24 hours by default)."""
    since = lookback_cutoff(now or latest_landing(spark, source_dir), hours=hours, days=days)
    return workspaces.changed_workspaces(tables.workspace_listing(spark, source_dir), since, include_personal)


def relevant_tenant_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.relevant_tenant_settings(tables.tenant_settings(spark, source_dir))


def source_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each data source is used, unused ones included."""
    return reports.source_usage(_inventory(spark, source_dir), tables.activity_log(spark, source_dir))


def listing_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workspaces added, removed or changed between successive listings."""
    return workspaces.listing_changes(tables.listing_history(spark, source_dir))
