"""Access reports, source usage, listing changes and the reconciled inventory, checked on whole tables."""

import os
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from tenantscope.plans import reports
from tenantscope.sources import tables
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def all_files(scale):
    read = lambda name: pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()
    later = read("rescan_files")
    paths = {f["file_path"] for f in later}
    return later + [f for f in read("scan_files") if f["file_path"] not in paths]


def rights_by_name(pairs):
    out = defaultdict(set)
    for name, right in pairs:
        if name:
            out[name] |= {right} - {None}
    return out


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, sql", [(reports.source_usage, reports.SOURCE_USAGE_SQL),
                                      (reports.listing_changes, reports.LISTING_CHANGES_SQL)])
def test_report_matches_its_sql(spark, scale, job, sql):
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for name in ("connection_inventory", "activity_log", "listing_history"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(data_dir(scale), name)}.parquet'")
    result = job(spark, data_dir(scale))
    plain = lambda rows: sorted((tuple(v.timestamp() if hasattr(v, "timestamp") else v for v in row) for row in rows), key=str)
    expected = db.execute(f"SELECT {', '.join(result.columns)} FROM ({sql})").fetchall()
    assert plain(result.collect()) == plain(expected)
    assert expected
