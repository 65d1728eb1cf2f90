"""Locations of the governance tables in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenantscope import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, source_dir: str, name: str,
                       schema: StructType | None = None) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` under a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def activity_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet_table(spark, source_dir, "activity_log", schemas.ACTIVITY_LOG_SCHEMA)


def _landed_files(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of landed files, dealt out by path if it comes in fewer splits than there are cores.

    Parsing is bound by CPU, and a small table may hold all files in one split. A table with enough splits is read
    as it lies, so no file is shuffled.
    """
    files = read_parquet_table(spark, source_dir, name, schemas.SCAN_FILES_SCHEMA)
    splits = files.select("file_path").rdd.getNumPartitions()
    return files.repartition("file_path") if splits < spark.sparkContext.defaultParallelism else files


def scan_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed scan files."""
    return _landed_files(spark, source_dir, "scan_files")


def all_scan_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files of every round of scans; a path that landed in both rounds counts as its later file."""
    later, earlier = (_landed_files(spark, source_dir, name) for name in ("rescan_files", "scan_files"))
    other = earlier.join(later.select("file_path"), "file_path", "left_anti").select(*later.columns)
    return later.unionByName(other)


def workspace_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet_table(spark, source_dir, "workspace_listing", schemas.WORKSPACE_LISTING_SCHEMA)


def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet_table(spark, source_dir, "listing_history", schemas.LISTING_HISTORY_SCHEMA)


def tenant_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet_table(spark, source_dir, "tenant_settings", schemas.TENANT_SETTINGS_SCHEMA)


def connection_inventory_path(source_dir: str) -> str:
    return table_path(source_dir, "connection_inventory")
