"""Inventory merges and jobs checked against the brute-force model, plus publish behaviour."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenantscope import schemas
from tenantscope.operators import merge
from tenantscope.sinks.publish import VersionedTable, publish, read_current
from tenantscope.sources.inventory import load_inventory_path
from tests.conftest import data_dir

KEY_INDEX = [schemas.INVENTORY_COLUMNS.index(c) for c in schemas.CONNECTION_KEY]


def key_of(row):
    return tuple(row[i] for i in KEY_INDEX)


def landed(scale):
    return pq.read_table(f"{data_dir(scale)}/scan_files.parquet").to_pylist()


def check_merge(result_rows, existing, new_by_origin):
    by_key = defaultdict(list)
    for row in existing:
        by_key[key_of(row)].append(row)
    got = {}
    for row in result_rows:
        assert key_of(row) not in got, "keys must be unique"
        got[key_of(row)] = row
    assert set(got) == set(by_key) | set(new_by_origin)
    for key, row in got.items():
        if key in new_by_origin:
            latest = max(new_by_origin[key])
            assert row in new_by_origin[key][latest]
        else:
            assert row in by_key[key]


def listing_model(scale):
    rows = pq.read_table(f"{data_dir(scale)}/workspace_listing.parquet").to_pylist()
    listed = {}
    for r in rows:
        if r["workspace_id"] is None or r["workspace_id"] == "":
            continue
        kind = (r["type"] or "").lower() or "unknown"
        listed.setdefault(r["workspace_id"], set()).add(kind)
    return listed


def test_publish_keeps_old_rows_when_new_rows_are_empty(spark, scratch_dir):
    table = VersionedTable(f"{scratch_dir}/t", "publish_probe_table")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    assert publish(spark, first, table) is not None
    assert publish(spark, spark.createDataFrame([], "x int"), table) is None
    assert sorted(r.x for r in read_current(spark, table).collect()) == [1, 2]
    assert sorted(r.x for r in spark.table("publish_probe_table").collect()) == [1, 2]
    publish(spark, read_current(spark, table).withColumn("x", F.col("x") * 10), table)
    assert sorted(r.x for r in spark.table("publish_probe_table").collect()) == [10, 20]


def test_failed_write_leaves_previous_version_readable(spark, scratch_dir):
    table = VersionedTable(f"{scratch_dir}/t")
    publish(spark, spark.createDataFrame([(1,)], "x int"), table)
    failing = spark.createDataFrame([("a",)], "s string").select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
    with pytest.raises(Exception):
        publish(spark, failing, table)
    assert [r.x for r in read_current(spark, table).collect()] == [1]


def test_absent_inventory_reads_as_empty_and_other_errors_propagate(spark, scratch_dir):
    empty = load_inventory_path(spark, f"{scratch_dir}/missing")
    assert empty.columns == list(schemas.INVENTORY_COLUMNS) and empty.count() == 0
    broken = os.path.join(scratch_dir, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as handle:
        handle.write("made-up bytes for the test, not a Parquet file")
    with pytest.raises(Exception):
        load_inventory_path(spark, broken).collect()


def test_older_inventory_without_columns_merges_with_nulls(spark):
    # A made-up older inventory row for the test, lacking several columns.
    old = spark.createDataFrame([("w", "i", "c", None, None, "e", "n")],
                                "workspace_id string, item_id string, connector string, server string, "
                                "database string, endpoint string, item_name string")
    merged = merge.merge_connections(old, spark.createDataFrame([], schemas.INVENTORY_SCHEMA)).collect()
    assert len(merged) == 1 and merged[0].target is None and merged[0].item_name == "n"
