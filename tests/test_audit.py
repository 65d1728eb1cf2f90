"""Audit operators on a hand-built log, and every query with reference SQL against DuckDB."""

import os
from datetime import datetime, timezone

import duckdb
import pytest

from tenantscope.operators import audit
from tenantscope.plans import audit as audit_plans
from tenantscope.plans import reports as report_plans
from tenantscope.plans import scans as scan_plans
from tests.conftest import data_dir


def ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# Made-up audit events for the test: bounds, wrong case, NULL actor and time.
EVENTS = [
    (ts("2025-11-01T00:00:00"), "a", "AddExternalResource", "w", "i"),
    (ts("2025-11-15T12:00:00"), "a", "AcceptExternalDataShare", "w", "i"),
    (ts("2025-11-16T08:00:00"), None, "AddExternalResource", "w", "i"),
    (ts("2025-12-02T00:00:00"), "b", "AddExternalResource", "w", "i"),
    (ts("2025-12-02T00:00:01"), "b", "AddExternalResource", "w", "i"),
    (ts("2025-11-20T00:00:00"), "a", "ViewReport", "w", "i"),
    (ts("2025-11-20T00:00:00"), "a", "addexternalresource", "w", "i"),
    (None, "a", "AddExternalResource", "w", "i"),
]


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(
        EVENTS, "Timestamp timestamp, Actor string, Operation string, WorkspaceId string, ItemId string")


def test_range_is_inclusive_and_matching_is_exact(events):
    assert audit.external_access_events(events).count() == 4


def test_summaries_differ_on_null_actors(events):
    assert {tuple(r) for r in audit.actor_summary(events).collect()} == {("a", 2), ("b", 1), (None, 1)}
    assert {tuple(r) for r in audit.operation_summary(events).collect()} == {
        ("AddExternalResource", 2), ("AcceptExternalDataShare", 1)}
    assert {tuple(r) for r in audit.operation_ranking(events).collect()} == {
        ("AddExternalResource", 3), ("AcceptExternalDataShare", 1)}


def test_saved_summaries_come_from_one_pre_aggregate(events):
    counts = audit.actor_operation_counts(audit.external_access_events(events))
    assert {tuple(r) for r in audit.actor_summary_from_counts(counts).collect()} == {("a", 2), ("b", 1), (None, 1)}
    assert {tuple(r) for r in audit.operation_summary_from_counts(counts).collect()} == {
        ("AddExternalResource", 2), ("AcceptExternalDataShare", 1)}


def test_audit_job_publishes_and_registers_both_summaries(spark, events, scratch_dir):
    detail = audit_plans.run_external_access_audit(spark, events, scratch_dir)
    assert detail.count() == 4
    assert {tuple(r) for r in spark.table("ActorSummary").collect()} == {("a", 2), ("b", 1), (None, 1)}
    assert spark.table("OperationSummary").count() == 2
    audit_plans.run_external_access_audit(spark, events.limit(0), scratch_dir)
    assert spark.table("ActorSummary").count() == 0


def test_activity_log_reads_csv_and_json_under_one_schema(spark, scratch_dir):
    # Made-up log rows for the test, one with a malformed time.
    header = "event_id,event_time,actor,operation,workspace_id,item_id,item_name,is_success,ingested_at\n"
    lines = ["e1,2025-11-02T10:00:00Z,a,AddExternalResource,w,i,n,true,2025-11-02T10:05:00Z\n",
             "e2,not-a-time,B ,ViewReport,w,,,,2025-11-02T10:05:00Z\n"]
    path = os.path.join(scratch_dir, "log.csv")
    with open(path, "w") as handle:
        handle.write(header + "".join(lines))
    from tenantscope.sources.activity import load_activity_log
    rows = load_activity_log(spark, path, "csv").orderBy("Operation").collect()
    assert rows[0].Timestamp == datetime(2025, 11, 2, 10, 0) and rows[1].Timestamp is None
    assert rows[1].Actor == "B " and len(rows) == 2


def _duckdb(scale):
    con = duckdb.connect()
    for table in ["activity_log", "scan_files", "workspace_listing", "connection_inventory", "tenant_settings"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir(scale)}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, datetime):
        return (value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value).isoformat()
    if isinstance(value, float):
        return round(value, 9)
    return value


ORACLE_CHECKED = [
    (audit_plans.actor_ranking, audit_plans.ACTOR_RANKING_SQL),
    (audit_plans.external_access_detail, audit_plans.EXTERNAL_ACCESS_DETAIL_SQL),
    (audit_plans.audit_preview, audit_plans.AUDIT_PREVIEW_SQL),
    (audit_plans.actor_summary, audit_plans.ACTOR_SUMMARY_SQL),
    (audit_plans.operation_summary, audit_plans.OPERATION_SUMMARY_SQL),
    (audit_plans.operation_ranking, audit_plans.OPERATION_RANKING_SQL),
    (audit_plans.activity_log_load, audit_plans.ACTIVITY_LOG_LOAD_SQL),
    (audit_plans.activity_log_dedupe, audit_plans.ACTIVITY_LOG_DEDUPE_SQL),
    (audit_plans.actor_first_external_access, audit_plans.ACTOR_FIRST_EXTERNAL_ACCESS_SQL),
    (audit_plans.external_access_by_connector, audit_plans.EXTERNAL_ACCESS_BY_CONNECTOR_SQL),
    (audit_plans.external_access_by_owner, audit_plans.EXTERNAL_ACCESS_BY_OWNER_SQL),
    (audit_plans.external_access_personal_workspaces, audit_plans.EXTERNAL_ACCESS_PERSONAL_WORKSPACES_SQL),
    (audit_plans.owner_external_exposure, audit_plans.OWNER_EXTERNAL_EXPOSURE_SQL),
    (report_plans.workspace_listing_load, report_plans.WORKSPACE_LISTING_LOAD_SQL),
    (report_plans.changed_workspaces, report_plans.CHANGED_WORKSPACES_SQL),
    (report_plans.inventory_load, report_plans.INVENTORY_LOAD_SQL),
    (report_plans.cloud_connections, report_plans.CLOUD_CONNECTIONS_SQL),
    (report_plans.connections_by_owner, report_plans.CONNECTIONS_BY_OWNER_SQL),
    (report_plans.connector_counts, report_plans.CONNECTOR_COUNTS_SQL),
    (report_plans.owner_counts, report_plans.OWNER_COUNTS_SQL),
    (report_plans.cloud_by_workspace, report_plans.CLOUD_BY_WORKSPACE_SQL),
    (report_plans.cloud_by_connector, report_plans.CLOUD_BY_CONNECTOR_SQL),
    (report_plans.recently_modified, report_plans.RECENTLY_MODIFIED_SQL),
    (report_plans.relevant_tenant_settings, report_plans.RELEVANT_TENANT_SETTINGS_SQL),
    (report_plans.workspace_connection_rollup, report_plans.WORKSPACE_CONNECTION_ROLLUP_SQL),
    (report_plans.connection_scope_by_item_type, report_plans.CONNECTION_SCOPE_BY_ITEM_TYPE_SQL),
    (report_plans.connector_target_spread, report_plans.CONNECTOR_TARGET_SPREAD_SQL),
    (scan_plans.payload_counts, scan_plans.PAYLOAD_COUNTS_SQL),
    (scan_plans.scan_file_intake, scan_plans.SCAN_FILE_INTAKE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CHECKED, ids=[q.__name__ for q, _ in ORACLE_CHECKED])
def test_query_matches_reference_sql(spark, scale, query, sql):
    got = query(spark, data_dir(scale))
    expected = _duckdb(scale).execute(sql)
    assert got.columns == [d[0] for d in expected.description]
    ours = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=repr)
    theirs = sorted((tuple(_norm(v) for v in r) for r in expected.fetchall()), key=repr)
    assert ours == theirs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_queries_stay_within_their_error(spark, scale):
    con = _duckdb(scale)
    exact = dict(con.execute("SELECT operation, count(DISTINCT actor) FROM activity_log "
                             "WHERE operation IS NOT NULL GROUP BY 1").fetchall())
    for r in audit_plans.approx_distinct_actors(spark, data_dir(scale)).collect():
        tolerance = 2 if exact[r.Operation] < 40 else 0.05 * exact[r.Operation]
        assert abs(r.distinct_actors - exact[r.Operation]) <= tolerance
    counts = sorted(n for (n,) in con.execute(
        "SELECT count(*) FROM activity_log WHERE actor IS NOT NULL GROUP BY actor").fetchall())
    q = audit_plans.actor_activity_quantiles(spark, data_dir(scale)).first()
    assert q.actors == len(counts)
    for value, fraction in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        ranks = [i for i, n in enumerate(counts, start=1) if n == value]
        assert ranks and min(abs(rank - fraction * len(counts)) for rank in ranks) <= max(1, 0.01 * len(counts)) + 1
