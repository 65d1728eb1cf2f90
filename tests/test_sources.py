"""Readers: landed folders and single files, listing responses, other log formats."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tenantscope.functions import cutoff_text, lookback_cutoff
from tenantscope.functions.variant import setting
from tenantscope.operators import payloads
from tenantscope.sources.activity import load_activity_log
from tenantscope.sources.listing import read_listing_json

# A made-up scan payload for the test.
PAYLOAD = {"workspaces": [{"id": "w1", "name": "A", "type": "Workspace", "items": [{"id": "i1", "type": "Report"}]}]}


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_listing_responses_in_three_shapes(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "listing")
    write(os.path.join(folder, "a.json"), json.dumps([{"id": "w2", "name": "B"}, "junk"]))
    write(os.path.join(folder, "b.json"), json.dumps({"workspaces": [{"id": "w1", "type": "Workspace"}]}))
    write(os.path.join(folder, "c.json"), json.dumps({"value": [{"id": "w3", "modifiedDateTime": "2025-12-01T00:00:00Z"}]}))
    rows = read_listing_json(spark, folder)
    assert sorted(r.workspace_id for r in rows.collect()) == ["w1", "w2", "w3"]
    assert [r.workspace_id for r in read_listing_json(spark, folder, top=2).collect()] == ["w1", "w2"]


def test_listing_times_are_utc_and_keys_may_repeat(spark, scratch_dir):
    """A made-up response with a time without a zone, one with an offset and a repeated key."""
    write(os.path.join(scratch_dir, "l", "a.json"), '''[{"id": "x", "id": "w1", "modifiedDateTime": "2025-12-01T10:00:00"},
        {"id": "w2", "modifiedDateTime": "2025-12-01T12:00:00.5+02:00"}, {"id": "w3", "modifiedDateTime": "soon"}]''')
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        rows = read_listing_json(spark, os.path.join(scratch_dir, "l")).select(
            "workspace_id", F.unix_millis("modified_at")).collect()
    noon = int(datetime(2025, 12, 1, 10, tzinfo=timezone.utc).timestamp() * 1000)
    assert {tuple(r) for r in rows} == {("w1", noon), ("w2", noon + 500), ("w3", None)}


def test_activity_log_reads_json_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log.json")
    # Made-up log lines for the test.
    write(path, "\n".join(json.dumps(r) for r in [
        {"event_id": "e1", "event_time": "2025-11-02T10:00:00+00:00", "actor": "a", "operation": "AddExternalResource"},
        {"event_id": "e2", "event_time": "2025-11-02 10:00:00", "actor": None, "operation": "ViewReport"},
    ]))
    rows = sorted(load_activity_log(spark, path, "json").collect(), key=lambda r: r.Operation)
    assert rows[0].Timestamp == rows[1].Timestamp == datetime(2025, 11, 2, 10, 0)


def test_cutoff_text_is_utc_seconds_with_z():
    now = datetime(2025, 1, 2, 12, 0, 0, 900000, tzinfo=timezone.utc)
    assert cutoff_text(lookback_cutoff(now, days=1.5)) == "2025-01-01T00:00:00Z"


def test_activity_log_reads_a_catalog_table(spark):
    # Made-up log rows for the test.
    rows = [("e1", datetime(2025, 11, 2, 10, tzinfo=timezone.utc), "a", "AddExternalResource", "w", "i", "n", True,
             datetime(2025, 11, 2, 11, tzinfo=timezone.utc))]
    spark.createDataFrame(rows, "event_id string, event_time timestamp, actor string, operation string, "
                                "workspace_id string, item_id string, item_name string, is_success boolean, "
                                "ingested_at timestamp").createOrReplaceTempView("probe_activity_log")
    got = load_activity_log(spark, "probe_activity_log", "table").collect()
    assert [tuple(r)[1:] for r in got] == [("a", "AddExternalResource", "w", "i")]


def test_datasource_export_writes_one_quoted_csv(spark, scratch_dir):
    from tenantscope.plans.scans import run_tenant_datasource_export
    from tenantscope.sources import tables
    from tests.conftest import data_dir
    rows = run_tenant_datasource_export(spark, tables.scan_files(spark, data_dir("sf0.01")), scratch_dir)
    folder = os.path.join(scratch_dir, "datasource_instances_csv")
    parts = [name for name in os.listdir(folder) if name.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert lines[0] == '"DatasourceType","DatasourceId","GatewayId","ConnectionDetails","Server","Database","Url","Account"'
    assert len(lines) == rows.count() + 1
    assert all(line.startswith('"') and line.endswith('"') for line in lines)
    assert any(',"",' in line for line in lines[1:])


def test_every_workspace_finds_the_last_one_with_its_id(spark):
    # A made-up payload for the test: repeated, missing and empty ids.
    ids = ["a", None, "b", "a", "", None, "", "b", "c"]
    body = json.dumps({"workspaces": [{"name": f"n{i}"} | ({} if x is None else {"id": x}) for i, x in enumerate(ids)],
                       "workspace_sidecar": {"a": {"name": "A"}, "": {"name": "E"}, "z": {"name": "Z"}}})
    files = spark.createDataFrame([("f", "s", "full", None, body)],
                                  "file_path string, scan_id string, mode string, landed_at timestamp, body string")
    rows = payloads.workspace_elements(payloads.accepted_payloads(files), derive_sidecar=True).collect()
    last = {x: i for i, x in enumerate(ids) if x is not None}
    assert {(r.ws_index, r.last_index, r.sidecar_name) for r in rows} == {
        (i, last.get(x), {"a": "A", "": "E"}.get(x, "")) for i, x in enumerate(ids)}
    assert all(r.derived_name == f"n{r.last_index}" for r in rows if r.last_index is not None)
