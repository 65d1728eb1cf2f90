"""Plan checks: no Python evaluation, filters and column pruning reach the scans, one pass over inputs."""

import contextlib
import io
import re

import pytest

from tenantscope.operators.inventory_rows import full_scan_rows
from tenantscope.plans import audit, reports, scans
from tenantscope.sources import tables
from tests.conftest import data_dir

READ_ONLY_QUERIES = [
    audit.actor_ranking, audit.actor_summary, audit.operation_summary, audit.external_access_detail,
    audit.audit_preview, audit.activity_log_dedupe, audit.approx_distinct_actors, audit.actor_activity_quantiles,
    audit.actor_first_external_access, audit.external_access_by_connector, audit.external_access_by_owner,
    audit.external_access_personal_workspaces, audit.owner_external_exposure,
    scans.item_rows, scans.flatten_connections, scans.dedupe_connections, scans.workspace_owners,
    scans.sidecar_from_payload, scans.datasource_instances, scans.payload_counts, scans.items_per_workspace,
    scans.gateway_dependencies, scans.workspace_scan_history, scans.unscanned_workspaces, scans.build_sidecar,
    scans.connection_drift,
    reports.connector_counts, reports.owner_counts, reports.cloud_by_workspace, reports.recently_modified,
    reports.workspace_connection_rollup, reports.connector_target_spread, reports.relevant_tenant_settings,
]


def plan_text(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("query", READ_ONLY_QUERIES, ids=[q.__name__ for q in READ_ONLY_QUERIES])
def test_no_python_evaluation_in_plans(spark, query):
    text = plan_text(query(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_audit_filters_and_columns_reach_the_scan(spark):
    text = plan_text(audit.actor_ranking(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(event_time), In(operation," in text
    assert "GreaterThanOrEqual(event_time" in text and "LessThanOrEqual(event_time" in text
    assert "ReadSchema: struct<event_time:timestamp,actor:string,operation:string>" in text


def test_reports_read_only_the_columns_they_use(spark):
    text = plan_text(reports.connector_counts(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<connector:string>" in text


def test_flatten_reads_the_scan_files_once(spark):
    text = plan_text(scans.flatten_connections(spark, data_dir("sf0.01")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    read_schema = re.search(r"ReadSchema: (struct<.*>)", text).group(1)
    assert "body:string" in read_schema and "size_bytes" not in read_schema and "scan_id" not in read_schema


@pytest.mark.parametrize("judged", [False, True], ids=["rows", "rows_and_rejects"])
def test_full_scans_are_parsed_once_for_rows_and_rejects(spark, judged):
    source = data_dir("sf0.01")
    rows = full_scan_rows(tables.scan_files(spark, source), tables.workspace_listing(spark, source), judged=judged)
    text = plan_text(rows)
    assert len(re.findall(r"ReadSchema: struct<.*body:string", text)) == 1
    assert ("reason" in rows.columns) == judged
