"""Properties: results do not depend on partitioning; string rules agree with Python's."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tenantscope.operators import merge, payloads
from tenantscope.operators.flatten import flatten_workspaces
from tenantscope.sources import tables
from tests.conftest import data_dir


def test_flatten_and_dedupe_do_not_depend_on_partitioning(spark):
    files = tables.scan_files(spark, data_dir("odd"))
    results = []
    for parts in (1, 3, 7):
        spread = files.repartition(parts, F.rand(seed=parts))
        rows = flatten_workspaces(payloads.with_embedded_sidecar(payloads.workspace_elements(
            payloads.accepted_payloads(spread))), extra_columns=["landed_at", "file_path", "root_index"])
        results.append((Counter(map(tuple, rows.drop("landed_at", "file_path", "root_index").collect())),
                        sorted(map(tuple, merge.dedupe_connections(rows).collect()), key=str)))
    assert results[0] == results[1] == results[2]


texts = st.one_of(st.none(), st.just(""), st.text(alphabet="ab |:", max_size=4))


def test_results_do_not_depend_on_ansi_mode(spark):
    from tenantscope.plans import reports, scans
    source = data_dir("odd")
    queries = (scans.payload_counts, scans.flatten_connections, scans.items_per_workspace,
               reports.relevant_tenant_settings)
    expected = [sorted(map(repr, q(spark, source).collect())) for q in queries]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.legacy.sizeOfNull", "true")
    try:
        assert [sorted(map(repr, q(spark, source).collect())) for q in queries] == expected
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.legacy.sizeOfNull", "false")


def test_archive_then_replay_equals_the_direct_result(spark, scratch_dir):
    from tenantscope.operators.inventory_rows import flatten_with_origin
    from tenantscope.plans.scans import archive_as_files, archive_payloads, read_archive
    files = tables.scan_files(spark, data_dir("odd")).where(F.col("scan_id").isNotNull() & F.col("mode").isNotNull())
    archive_payloads(files, f"{scratch_dir}/archive")
    replayed = flatten_with_origin(payloads.accepted_payloads(archive_as_files(read_archive(spark, f"{scratch_dir}/archive"))))
    direct = flatten_with_origin(payloads.accepted_payloads(files))
    columns = [c for c in direct.columns if c != "landed_at"]
    assert Counter(map(tuple, replayed.select(*columns).collect())) == Counter(map(tuple, direct.select(*columns).collect()))


key_values = st.sampled_from([None, "", "a", "b"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(key_values, key_values, key_values, st.sampled_from(["x", "y"])), max_size=6),
       st.lists(st.tuples(key_values, key_values, key_values, st.sampled_from(["p", "q"])), max_size=6))
def test_merge_keeps_every_key_once_and_new_values_win(spark, old, new):
    from tenantscope import schemas

    def frame(rows, landed):
        full = [{"workspace_id": w, "item_id": i, "connector": "c", "server": srv, "database": None,
                 "endpoint": None, "item_name": name, "cloud": True} for w, i, srv, name in rows]
        df = spark.createDataFrame(full, "workspace_id string, item_id string, connector string, server string, "
                                         "database string, endpoint string, item_name string, cloud boolean")
        return df.withColumn("landed_at", F.lit(landed).cast("timestamp")) if landed else df

    merged = merge.merge_connections(frame(old, None), frame(new, "2025-01-01 00:00:00")).collect()
    keys = [(r.workspace_id, r.item_id, r.server) for r in merged]
    assert len(keys) == len(set(keys))
    new_names = {}
    for w, i, srv, name in new:
        new_names.setdefault((w, i, srv), set()).add(name)
    old_names = {}
    for w, i, srv, name in old:
        old_names.setdefault((w, i, srv), set()).add(name)
    assert set(keys) == set(new_names) | set(old_names)
    for r in merged:
        key = (r.workspace_id, r.item_id, r.server)
        assert r.item_name in (new_names.get(key) or old_names[key])
    if merged:
        assert list(merged[0].asDict()) == list(schemas.INVENTORY_COLUMNS)
