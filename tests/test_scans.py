"""Scan-payload queries checked against the brute-force model on whole tables."""

import os
import json
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenantscope import schemas
from tenantscope.functions.variant import setting
from tenantscope.operators import payloads
from tenantscope.plans import scans
from tenantscope.sources import tables
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def landed(scale):
    return pq.read_table(f"{data_dir(scale)}/scan_files.parquet").to_pylist()


def test_workspace_json_export_writes_one_json_file_per_workspace(spark, scratch_dir):
    rows = scans.run_workspace_json_export(spark, tables.scan_files(spark, data_dir("sf0.01")), scratch_dir).collect()
    written = {}
    for path in Path(scratch_dir, "documents").glob("workspace_id=*/*.json"):
        workspace_id = unquote(path.parent.name.removeprefix("workspace_id="))
        assert workspace_id not in written
        written[workspace_id] = json.loads(path.read_text(encoding="utf-8"))
    assert written == {r.workspace_id: json.loads(r.document) for r in rows}


def test_a_repeated_key_keeps_its_last_value(spark):
    """The body is made up for the test."""
    body = '{"workspaces": [], "workspaces": [{"id": "w", "id": "w1", "items": []}]}'
    files = spark.createDataFrame([("a.json", None, None, None, len(body), body)], schemas.SCAN_FILES_SCHEMA)
    assert payloads.quarantine(files).count() == 0
    rows = payloads.workspace_elements(payloads.accepted_payloads(files)).select(F.try_variant_get("ws", "$.id", "string"))
    assert [r[0] for r in rows.collect()] == ["w1"]


def test_a_table_with_enough_splits_is_not_shuffled(spark, scratch_dir):
    rows = [(f"{k}.json", None, None, None, 2, "{}") for k in range(40)]
    for parts in (1, 8):
        spark.createDataFrame(rows, schemas.SCAN_FILES_SCHEMA).repartition(parts).write.option(
            "parquet.block.size", 1024).parquet(f"{scratch_dir}/{parts}/scan_files.parquet")
    with setting(spark, "spark.sql.files.openCostInBytes", str(64 << 20)):
        plans = [tables.scan_files(spark, f"{scratch_dir}/{parts}")._jdf.queryExecution().toString() for parts in (1, 8)]
    assert ["Exchange" in plan for plan in plans] == [True, False]
