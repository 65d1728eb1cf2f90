"""Access reports: changed rights, unused rights and outdated owner lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantscope.operators import access, payloads
from tenantscope.sources import tables
from tenantscope.sources.inventory import load_inventory_path


def _workspaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.workspace_elements(payloads.accepted_payloads(tables.all_scan_files(spark, source_dir)))


def access_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who gained, lost or changed rights between successive scans of a workspace."""
    return access.access_changes(_workspaces(spark, source_dir)).select(
        "workspace_id", "principal", "file_path", "landed_at", "old_rights", "new_rights")


def workspace_access_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everyone with rights in a workspace and when they last used it."""
    return access.access_review(_workspaces(spark, source_dir), tables.activity_log(spark, source_dir))


def stale_workspace_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored owners who are no longer admins or members."""
    inventory = load_inventory_path(spark, tables.connection_inventory_path(source_dir))
    return access.stale_owners(_workspaces(spark, source_dir), inventory)
