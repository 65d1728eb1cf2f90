"""Schemas, keys and default parameter lists shared by all jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# Operations that mean data left the tenant or an outside party reached in.
EXTERNAL_OPERATIONS = (
    "AcceptExternalDataShare",
    "AddExternalResource",
    "AddLinkToExternalResource",
    "AnalyzedByExternalApplication",
)

# Default audit range; both bounds are inclusive instants.
DEFAULT_AUDIT_START = datetime(2025, 11, 1, tzinfo=timezone.utc)
DEFAULT_AUDIT_END = datetime(2025, 12, 2, tzinfo=timezone.utc)

# Connectors counted as cloud connections even behind a gateway (lower case).
CLOUD_CONNECTORS = (
    "azuresqldatabase", "sqlserverless", "synapse", "kusto", "onelake", "adls",
    "abfss", "s3", "rest", "sharepointonline", "dynamics365", "salesforce",
    "snowflake", "fabriclakehouse",
)

# Keywords that mark a tenant setting as relevant to metadata scanning.
SETTING_KEYWORDS = ("metadata", "scan", "admin", "api")

# Access rights that make a workspace user an owner.
OWNER_RIGHTS = ("Admin", "Member")
OWNER_LIMIT = 5

# Largest landed file read by default (2 GiB).
DEFAULT_MAX_FILE_BYTES = 2 * 1024 ** 3

ACTIVITY_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("actor", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("workspace_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("is_success", T.BooleanType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# The report's five-column shape of an activity event.
AUDIT_DETAIL_SCHEMA = T.StructType([
    T.StructField("Timestamp", T.TimestampType()),
    T.StructField("Actor", T.StringType()),
    T.StructField("Operation", T.StringType()),
    T.StructField("WorkspaceId", T.StringType()),
    T.StructField("ItemId", T.StringType()),
])

SCAN_FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("scan_id", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("body", T.StringType()),
])

WORKSPACE_LISTING_SCHEMA = T.StructType([
    T.StructField("workspace_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("capacity_id", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

LISTING_HISTORY_SCHEMA = T.StructType([T.StructField("listed_at", T.TimestampType()), *WORKSPACE_LISTING_SCHEMA.fields])

TENANT_SETTINGS_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("setting_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("can_specify_security_groups", T.BooleanType()),
    T.StructField("enabled_security_groups", T.ArrayType(T.StringType())),
    T.StructField("setting_group", T.StringType()),
])

# The connection inventory row, in column order.
INVENTORY_COLUMNS = (
    "workspace_id", "workspace_name", "workspace_kind", "workspace_users",
    "item_id", "item_name", "item_type", "item_creator", "item_modified_by",
    "item_modified_date", "connector", "target", "server", "database",
    "endpoint", "connection_scope", "cloud", "generation",
)
INVENTORY_SCHEMA = T.StructType([
    T.StructField(name, T.BooleanType() if name == "cloud" else T.StringType())
    for name in INVENTORY_COLUMNS
])

# One connection: the key the inventory is deduplicated and merged on.
CONNECTION_KEY = ("workspace_id", "item_id", "connector", "server", "database", "endpoint")

DATASOURCE_INSTANCE_COLUMNS = (
    "DatasourceType", "DatasourceId", "GatewayId", "ConnectionDetails",
    "Server", "Database", "Url", "Account",
)
