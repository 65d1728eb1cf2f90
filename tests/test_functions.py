"""Column functions: truthiness, targets, capitalisation, lookback cutoffs."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tenantscope.functions import (
    build_target, capitalize_first, contains_any, first_nonempty, is_falsy, lookback_cutoff, lower_or, utc_date,
)


def test_first_nonempty_returns_last_operand_as_is(spark):
    df = spark.createDataFrame([(None, ""), ("", "b"), ("a", "b"), (None, None)], "a string, b string")
    got = [r.v for r in df.select(first_nonempty(F.col("a"), F.col("b")).alias("v")).collect()]
    assert got == ["", "b", "a", None]


def test_lower_or_keeps_empty_string(spark):
    df = spark.createDataFrame([(None,), ("",), ("KQLDatabase",)], "t string")
    got = [tuple(r) for r in df.select(lower_or(F.col("t")), capitalize_first(lower_or(F.col("t")))).collect()]
    assert got == [("unknown", "Unknown"), ("", ""), ("kqldatabase", "Kqldatabase")]


def test_build_target_omits_empty_parts(spark):
    df = spark.createDataFrame([("s", "d", None), (None, "", None), ("", None, "e"), ("s", "d", "e"), (None, "d", "")], "s string, d string, e string")
    got = [r.t for r in df.select(build_target(F.col("s"), F.col("d"), F.col("e")).alias("t")).collect()]
    assert got == ["Server: s | Database: d", None, "Endpoint: e", "Server: s | Database: d | Endpoint: e", "Database: d"]


def test_is_falsy_follows_json_truthiness(spark):
    docs = ['{"f": null}', "{}", '{"f": 0}', '{"f": 0.0}', '{"f": ""}', '{"f": []}', '{"f": {}}', '{"f": false}',
            '{"f": "0"}', '{"f": true}', '{"f": 2}', '{"f": "x"}']
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    flag = F.try_variant_get(F.try_parse_json("j"), "$.f", "variant")
    got = [r.v for r in df.select(is_falsy(flag).alias("v")).collect()]
    assert got == [True, None, True, True, True, True, True, True, False, False, False, False]


def test_contains_any_ignores_case_and_null(spark):
    df = spark.createDataFrame([("AdminApis",), ("ScrapingGuard",), ("ExportToExcel",), (None,)], "n string")
    got = [r.v for r in df.select(contains_any(F.col("n"), ["metadata", "scan", "admin", "api"]).alias("v")).collect()]
    assert got == [True, True, False, False]


def test_lookback_cutoff_prefers_hours_and_truncates():
    now = datetime(2025, 1, 2, 12, 0, 0, 900000, tzinfo=timezone.utc)
    assert lookback_cutoff(now, hours=0.5, days=7) == datetime(2025, 1, 2, 11, 30, tzinfo=timezone.utc)
    assert lookback_cutoff(now) == datetime(2025, 1, 1, 12, 0, tzinfo=timezone.utc)


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(datetime(2025, 1, 2, 3, 0, tzinfo=timezone.utc),)], "t timestamp")
        assert df.select(utc_date(F.col("t")).alias("d")).first().d.isoformat() == "2025-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
