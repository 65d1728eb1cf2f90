"""New inventory rows for each refresh mode, with the payload origin used to pick survivors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope import schemas
from tenantscope.functions import is_nonempty, lower_or, vtext
from tenantscope.operators import flatten, payloads, workspaces
from tenantscope.sources.landed import select_landed_files

# Landing folder convention for hand-copied scan exports, as paths appear in the file table.
DEFAULT_LANDING_FOLDER = "Files/metadata_scans/landing/p000"

ORIGIN_COLUMNS = ["landed_at", "file_path", "root_index"]


def embedded_workspaces(accepted: DataFrame) -> DataFrame:
    """Workspace elements named by each payload's own sidecar, else by the payload."""
    return payloads.with_embedded_sidecar(payloads.workspace_elements(accepted))


def _with_origin(elements: DataFrame) -> DataFrame:
    """Flattened elements; where payloads were judged, each reject is a row with its ``reason`` and nothing else."""
    if "reason" not in elements.columns:
        return flatten.flatten_workspaces(elements, extra_columns=ORIGIN_COLUMNS)
    rows = flatten.flatten_workspaces(elements, extra_columns=[*ORIGIN_COLUMNS, "reason"], workspace_markers=True)
    return rows.where(~F.col("is_marker") | F.col("reason").isNotNull()).drop("is_marker")


def flatten_with_origin(found: DataFrame) -> DataFrame:
    """Flattened rows of accepted or judged payloads plus landed_at, file_path and root_index, used to pick survivors."""
    return _with_origin(embedded_workspaces(found))


def _with_listing_fields(elements: DataFrame, dimension: DataFrame, right_field: str | None) -> DataFrame:
    judged = "reason" in elements.columns
    columns = [*payloads.FILE_COLUMNS, "root_index", *(["reason"] if judged else []), "ws_index", "ws", "workspace_id"]
    listed = dimension.select("workspace_id", "workspace_name", "workspace_kind", F.lit(True).alias("is_listed"))
    joined = elements.select(*columns).join(listed, "workspace_id", "left" if judged else "inner")
    if judged:
        joined = joined.where(F.col("is_listed") | F.col("reason").isNotNull())
    return payloads.with_owners(joined.drop("is_listed"), right_field).withColumnRenamed("owners", "workspace_users")


def full_scan_rows(files: DataFrame, listing: DataFrame, include_personal: bool = True, judged: bool = False) -> DataFrame:
    """Rows of every listed workspace in full-scan payloads, named from the listing, owned per payload.

    The listing is reduced to one row per id and joined before items are
    exploded, so unlisted workspaces are never expanded. With ``judged``, what
    had to be rejected is there too, with its ``reason``.
    """
    return listed_scan_rows(files, full_scan_dimension(listing, include_personal), judged)


def full_scan_dimension(listing: DataFrame, include_personal: bool = True) -> DataFrame:
    """One row for each workspace that a full scan covers."""
    return workspaces.listing_dimension(workspaces.listed_workspaces(listing, include_personal))


def listed_scan_rows(files: DataFrame, dimension: DataFrame, judged: bool = False) -> DataFrame:
    """:func:`full_scan_rows` for a listing that is already reduced to one row per id."""
    read = payloads.judged_payloads if judged else payloads.accepted_payloads
    found = read(files.where(F.col("mode") == F.lit("full")))
    return _with_origin(_with_listing_fields(payloads.workspace_elements(found), dimension, "workspaceUserAccessRight"))


def incremental_rows(files: DataFrame, listing: DataFrame, since: datetime, include_personal: bool = True) -> DataFrame:
    """Rows of workspaces changed since ``since``, each from its latest accepted element of any mode."""
    changed = workspaces.changed_workspaces(listing, since, include_personal)
    dimension = workspaces.listing_dimension(workspaces.normalize_listing(listing))
    elements = payloads.workspace_elements(payloads.accepted_payloads(files)).select(
        *payloads.FILE_COLUMNS, "root_index", "ws_index", "ws", "workspace_id")
    latest = payloads.latest_elements(elements, ids=changed)
    return flatten.flatten_workspaces(_with_listing_fields(latest, dimension, None), extra_columns=ORIGIN_COLUMNS)


def replay_rows(files: DataFrame, folder: str | None = DEFAULT_LANDING_FOLDER, pattern: str = "*.json",
                max_bytes: int | None = schemas.DEFAULT_MAX_FILE_BYTES, single_file: str | None = None,
                judged: bool = False) -> DataFrame:
    """Rows of the selected files' payloads, each with its own embedded sidecar; ``judged`` adds the rejects."""
    selected = select_landed_files(files, folder, pattern, max_bytes, single_file)
    return flatten_with_origin(payloads.judged_payloads(selected) if judged else payloads.accepted_payloads(selected))


def scan_rows_with_derived_sidecar(files: DataFrame, scan_id: str) -> DataFrame:
    """Rows of one scan, with workspace fields from the sidecar derived from the same payload.

    An element whose id is NULL or ``""`` has no derived entry and falls back to
    the payload's own fields; every other element uses the fields of the last
    element with its id.
    """
    accepted = payloads.accepted_payloads(files.where(F.col("scan_id") == F.lit(scan_id)))
    elements = payloads.workspace_elements(accepted, derive_sidecar=True)
    has_entry = is_nonempty(F.col("workspace_id"))
    ws = F.col("ws")
    named = elements.select(
        *payloads.FILE_COLUMNS, "root_index", "ws_index", "ws", "workspace_id",
        F.when(has_entry, F.col("derived_name")).otherwise(F.coalesce(vtext(ws, "$.name"), F.lit(""))).alias("workspace_name"),
        F.when(has_entry, F.col("derived_kind")).otherwise(lower_or(vtext(ws, "$.type"))).alias("workspace_kind"),
        F.when(has_entry, F.col("derived_users")).alias("workspace_users"))
    return flatten.flatten_workspaces(named, extra_columns=ORIGIN_COLUMNS)


def scan_rows_with_embedded_sidecar(files: DataFrame, scan_id: str) -> DataFrame:
    return flatten_with_origin(payloads.accepted_payloads(files.where(F.col("scan_id") == F.lit(scan_id))))
