"""Jobs over landed scan files: intake, quarantine, flattening and metadata extracts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope import schemas
from tenantscope.functions import as_array, parse_json_text
from tenantscope.operators import extracts, flatten, merge, payloads, workspaces
from tenantscope.operators.inventory_rows import DEFAULT_LANDING_FOLDER, embedded_workspaces, flatten_with_origin
from tenantscope.session import new_run_dir
from tenantscope.sinks.files import write_documents_by_key, write_single_csv
from tenantscope.sinks.outcomes import split_outcomes
from tenantscope.sinks.publish import VersionedTable, publish
from tenantscope.sources import tables
from tenantscope.sources.landed import select_landed_files




# Payloads of every valid body: an object root, or each object element of an array root.
_PAYLOADS_SQL = """
docs AS (SELECT file_path, CAST(body AS JSON) AS j FROM selected WHERE json_valid(body)),
payloads AS (
  SELECT file_path, CAST(NULL AS INTEGER) AS root_index, j AS p FROM docs WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT d.file_path, CAST(e.key AS INTEGER) AS root_index, e.value AS p
  FROM docs d, json_each(d.j) e
  WHERE json_type(d.j) = 'ARRAY' AND json_type(e.value) = 'OBJECT'
)"""


def _array_size_sql(path: str, default: str = "0") -> str:
    return (f"CAST(CASE WHEN json_type(p, '{path}') = 'ARRAY' THEN json_array_length(p, '{path}') "
            f"ELSE {default} END AS BIGINT)")


PAYLOAD_COUNTS_SQL = f"""
WITH selected AS (SELECT file_path, body FROM scan_files), {_PAYLOADS_SQL}
SELECT file_path, root_index,
       {_array_size_sql('$.workspaces')} AS workspace_count,
       {_array_size_sql('$.datasourceInstances', 'NULL')} AS instance_count,
       {_array_size_sql('$.dataflows')} AS dataflow_count,
       {_array_size_sql('$.datasets')} AS dataset_count,
       coalesce(json_type(p, '$.datasourceInstances') <> 'NULL', false) AS has_instances
FROM payloads
"""

# Files directly in the landing folder, named *.json, within the 2 GiB limit.
SCAN_FILE_INTAKE_SQL = f"""
WITH selected AS (
  SELECT file_path, body FROM scan_files
  WHERE starts_with(file_path, '{DEFAULT_LANDING_FOLDER}/')
    AND strpos(substr(file_path, {len(DEFAULT_LANDING_FOLDER) + 2}), '/') = 0
    AND ends_with(file_path, '.json') AND size_bytes <= 2147483648
), {_PAYLOADS_SQL}
SELECT file_path, root_index, {_array_size_sql('$.workspaces')} AS workspace_count
FROM payloads
"""


def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.scan_files(spark, source_dir)


def _accepted(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.accepted_payloads(_files(spark, source_dir))


def _all(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.all_payloads(_files(spark, source_dir))


# ---------------------------------------------------------------- intake and quarantine

def run_scan_file_intake(spark: SparkSession, files: DataFrame, quarantine_table: VersionedTable | None = None,
                         folder: str | None = DEFAULT_LANDING_FOLDER, pattern: str = "*.json",
                         max_bytes: int | None = schemas.DEFAULT_MAX_FILE_BYTES,
                         single_file: str | None = None) -> DataFrame:
    """Payloads found in the selected files, with their workspace counts.

    Files that fail to parse are written to ``quarantine_table`` (when given)
    and the run continues with the rest.
    """
    selected = select_landed_files(files, folder, pattern, max_bytes, single_file)
    found = extracts.payload_summary(payloads.judged_payloads(selected), "reason")
    if quarantine_table is not None:
        found = split_outcomes(spark, found, quarantine_table.root, quarantine_table)
    return found.where(~F.col("reason").eqNullSafe(payloads.REASON_INVALID_JSON)).select(
        "file_path", F.col("root_index").cast("int"), "workspace_count")


def scan_file_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "scan_file_intake")
    return run_scan_file_intake(spark, _files(spark, source_dir), VersionedTable(f"{run}/quarantine"))


def run_quarantine(spark: SparkSession, files: DataFrame, table: VersionedTable,
                   folder: str | None = DEFAULT_LANDING_FOLDER, pattern: str = "*.json",
                   max_bytes: int | None = schemas.DEFAULT_MAX_FILE_BYTES,
                   single_file: str | None = None) -> DataFrame:
    """Write the rejects of the selected files to a quarantine table and return them."""
    selected = select_landed_files(files, folder, pattern, max_bytes, single_file)
    location = publish(spark, payloads.quarantine(selected), table, allow_empty=True)
    return spark.read.parquet(location)


def bad_json_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "bad_json_quarantine")
    return run_quarantine(spark, _files(spark, source_dir), VersionedTable(f"{run}/quarantine", None))


# ---------------------------------------------------------------- payload-level extracts

def payload_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.payload_counts(_all(spark, source_dir)).withColumn("root_index", F.col("root_index").cast("int"))


def datasource_instances(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.datasource_instances(_all(spark, source_dir))


def run_tenant_datasource_export(spark: SparkSession, files: DataFrame, output_dir: str) -> DataFrame:
    """Datasource instances of every payload, written once as Parquet and once as one CSV file."""
    rows = extracts.datasource_instances(payloads.all_payloads(files)).select(*schemas.DATASOURCE_INSTANCE_COLUMNS)
    location = publish(spark, rows, VersionedTable(f"{output_dir}/datasource_instances"), allow_empty=True)
    written = spark.read.parquet(location)
    write_single_csv(written, f"{output_dir}/datasource_instances_csv")
    return written


def tenant_datasource_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_tenant_datasource_export(spark, _files(spark, source_dir), new_run_dir(spark, "tenant_datasource_export"))


def items_per_workspace(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.items_per_workspace(_accepted(spark, source_dir))


def default_dataflow_workspace(accepted: DataFrame) -> str | None:
    """A sample workspace to list dataflows of: the one whose elements hold the most dataflows."""
    items = payloads.item_elements(payloads.workspace_elements(accepted)).select(
        "workspace_id", F.lower(F.try_variant_get("item", "$.type", "string")).alias("t"))
    row = (items.where(F.col("t") == "dataflow").where(F.col("workspace_id").isNotNull())
           .groupBy("workspace_id").count()
           .orderBy(F.col("count").desc(), F.col("workspace_id")).select("workspace_id").first())
    return row["workspace_id"] if row else None


def workspace_dataflows(spark: SparkSession, source_dir: str, workspace_id: str | None = None) -> DataFrame:
    accepted = _accepted(spark, source_dir)
    target = workspace_id or default_dataflow_workspace(accepted) or ""
    return extracts.workspace_dataflows(accepted, target)


def workspace_scan_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.workspace_scan_history(_accepted(spark, source_dir))


def gateway_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.gateway_dependencies(_accepted(spark, source_dir))


def unscanned_workspaces(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = workspaces.normalize_listing(tables.workspace_listing(spark, source_dir))
    return extracts.unscanned_workspaces(cleaned, _accepted(spark, source_dir))


def workspace_extract_by_ids(all_payloads: DataFrame, ids: DataFrame | Iterable[str]) -> DataFrame:
    """Unflattened elements of the chosen workspaces; ``ids`` is a list or a DataFrame of workspace_id."""
    if isinstance(ids, DataFrame):
        elements = payloads.workspace_elements(all_payloads).join(
            ids.select("workspace_id").distinct(), "workspace_id", "left_semi")
        return elements.select("file_path", F.col("root_index").cast("int"), F.col("ws_index").cast("int"),
                               "workspace_id", F.to_json(F.col("ws")).alias("workspace_json"))
    return extracts.workspace_extract(all_payloads, ids)


def workspace_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metadata of the workspaces the listing reports as deleted or being removed."""
    cleaned = workspaces.normalize_listing(tables.workspace_listing(spark, source_dir))
    retiring = cleaned.where(F.col("state").isin("Deleted", "Removing")).select("workspace_id")
    return workspace_extract_by_ids(_all(spark, source_dir), retiring)


def run_workspace_json_export(spark: SparkSession, files: DataFrame, output_dir: str) -> DataFrame:
    """One JSON document per workspace (its latest element), in a folder per workspace id.

    The documents are first published as a table, then written out from it, so
    the payloads are parsed once.
    """
    docs = extracts.latest_workspace_documents(payloads.all_payloads(files))
    location = publish(spark, docs, VersionedTable(f"{output_dir}/documents_table"), allow_empty=True)
    table = spark.read.parquet(location)
    elements = as_array(parse_json_text(F.col("document")), "$.workspaces")
    write_documents_by_key(table.select("workspace_id", elements.alias("workspaces")), f"{output_dir}/documents", ["workspace_id"])
    return table


def workspace_json_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_workspace_json_export(spark, _files(spark, source_dir), new_run_dir(spark, "workspace_json_export"))


def archive_payloads(files: DataFrame, folder: str) -> None:
    """Archive each payload of files with a scan id and mode as a JSON document of its own.

    Documents lie in ``documents/mode=/scan_id=/file=/root_index=`` folders and are the plain payloads, sidecar
    included, so any reader of landed files can replay them. ``manifest`` names the landed file behind each
    ``file`` and when it landed. Rows are dealt out by file, so a scan fetched many times is not one task.
    """
    chosen = files.where(F.col("scan_id").isNotNull() & F.col("mode").isNotNull())
    file = F.sha2("file_path", 256)
    chosen.select(file.alias("file"), "file_path", "landed_at").write.mode("errorifexists").parquet(f"{folder}/manifest")
    docs = payloads.all_payloads(chosen, with_text=True).select("mode", "scan_id", file.alias("file"), "root_index",
                                                payloads.payload_text().alias("document"))
    docs.repartition("file").write.mode("errorifexists").partitionBy("mode", "scan_id", "file", "root_index").text(
        f"{folder}/documents")


_ARCHIVED = "document string, mode string, scan_id string, file string, root_index int"


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads archived by :func:`archive_payloads`, each with the file that it landed in."""
    docs = spark.read.schema(_ARCHIVED).option("wholetext", True).text(f"{folder}/documents")
    return docs.join(spark.read.parquet(f"{folder}/manifest"), "file").select(
        "mode", "scan_id", "file_path", "root_index", "document", "landed_at")


def archive_as_files(archive: DataFrame) -> DataFrame:
    """Archived payloads in the landed-file shape, so every scan job can read them."""
    return archive.select("file_path", "scan_id", "mode", "landed_at",
                          F.octet_length("document").cast("bigint").alias("size_bytes"), F.col("document").alias("body"))


def payload_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = f"{new_run_dir(spark, 'payload_archive')}/archive"
    archive_payloads(_files(spark, source_dir), folder)
    return read_archive(spark, folder).drop("landed_at")


# ---------------------------------------------------------------- workspace-level views

def item_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.item_rows(_accepted(spark, source_dir))


def workspace_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    elements = payloads.with_owners(payloads.workspace_elements(_accepted(spark, source_dir)))
    return elements.select("file_path", F.col("root_index").cast("int"), F.col("ws_index").cast("int"),
                           "workspace_id", "owners")


def enrich_workspaces(spark: SparkSession, source_dir: str) -> DataFrame:
    elements = payloads.with_embedded_sidecar(payloads.workspace_elements(_accepted(spark, source_dir)))
    return elements.select("file_path", F.col("root_index").cast("int"), F.col("ws_index").cast("int"),
                           "workspace_id", "workspace_name", "workspace_kind", "workspace_users", "matched")


def sidecar_from_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    entries = payloads.sidecar_from_payload(payloads.workspace_elements(_accepted(spark, source_dir), derive_sidecar=True))
    return entries.select("file_path", F.col("root_index").cast("int"), "workspace_id", "name", "kind", "users")


def restrict_to_listed(spark: SparkSession, source_dir: str) -> DataFrame:
    listed = workspaces.normalize_listing(tables.workspace_listing(spark, source_dir))
    elements = payloads.restrict_to_ids(payloads.workspace_elements(_accepted(spark, source_dir)), listed)
    return elements.select("file_path", F.col("root_index").cast("int"), F.col("ws_index").cast("int"), "workspace_id")


def full_scan_owners(accepted: DataFrame) -> DataFrame:
    """Per workspace id, owners from its element in the latest accepted full-scan payload."""
    full = payloads.workspace_elements(accepted.where(F.col("mode") == F.lit("full")))
    # Owners are short texts: taken first, they spare the shuffle the workspaces' documents.
    owned = payloads.with_owners(full, "workspaceUserAccessRight")
    latest = payloads.latest_elements(owned.select("landed_at", "file_path", "root_index", "ws_index", "workspace_id", "owners"))
    return latest.select("workspace_id", "owners")


def build_sidecar_frame(listing: DataFrame, accepted: DataFrame) -> DataFrame:
    """Listing name and kind per id, with owners from the latest full scan (NULL when never scanned)."""
    dimension = workspaces.listing_dimension(workspaces.normalize_listing(listing))
    owners = full_scan_owners(accepted)
    return (dimension.join(owners, "workspace_id", "left")
            .select("workspace_id", F.col("workspace_name").alias("name"), F.col("workspace_kind").alias("kind"),
                    F.col("owners").alias("users")))


def build_sidecar(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_sidecar_frame(tables.workspace_listing(spark, source_dir), _accepted(spark, source_dir))


def default_scan_id(files: DataFrame) -> str | None:
    """A sample earlier scan: the scan id of the first full-scan file to land."""
    row = (files.where((F.col("mode") == "full") & F.col("scan_id").isNotNull())
           .orderBy("landed_at", "scan_id").select("scan_id").first())
    return row["scan_id"] if row else None


def scan_result_frame(files: DataFrame, scan_id: str) -> DataFrame:
    """Workspace elements (objects) of every payload of the files of one scan id."""
    chosen = payloads.all_payloads(files.where(F.col("scan_id") == F.lit(scan_id)))
    return payloads.workspace_elements(chosen).select(
        "file_path", F.col("root_index").cast("int"), F.col("ws_index").cast("int"), "workspace_id",
        F.try_variant_get("ws", "$.name", "string").alias("workspace_name"))


def scan_result_by_id(spark: SparkSession, source_dir: str, scan_id: str | None = None) -> DataFrame:
    files = _files(spark, source_dir)
    return scan_result_frame(files, scan_id or default_scan_id(files) or "")


# ---------------------------------------------------------------- flattening

def semantic_model_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten.flatten_workspaces(embedded_workspaces(_accepted(spark, source_dir)), flatten.SEMANTIC_TYPES)


def dataflow_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten.flatten_workspaces(embedded_workspaces(_accepted(spark, source_dir)), flatten.DATAFLOW_TYPES)


def activity_linked_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten.flatten_workspaces(embedded_workspaces(_accepted(spark, source_dir)), flatten.PIPELINE_TYPES)


def lakehouse_notebook_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten.flatten_workspaces(embedded_workspaces(_accepted(spark, source_dir)), flatten.LAKEHOUSE_NOTEBOOK_TYPES)


def placeholder_item_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten.placeholder_rows(embedded_workspaces(_accepted(spark, source_dir)))


def flatten_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten.flatten_workspaces(embedded_workspaces(_accepted(spark, source_dir)))


def dedupe_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge.dedupe_connections(flatten_with_origin(_accepted(spark, source_dir)))


def connection_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each connection first and last appeared in the landed scans."""
    return extracts.connection_drift(flatten_with_origin(_accepted(spark, source_dir)))
