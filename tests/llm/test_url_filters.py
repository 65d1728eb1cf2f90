"""Captures against a plain replay of the list. Hosts and events are made up for the test."""

import datetime
import random

from tenantscope.llm import url_filters

DAY = lambda n: datetime.datetime(2025, 1, 1) + datetime.timedelta(days=n)


def test_captures_match_a_replay_of_the_list(spark):
    rng = random.Random(6)
    entries = ["bad.test", "sub.bad.test", "ok.test/ads", "ok.test/ads/x", "other.test"]
    events = [(rng.choice(entries), DAY(rng.randrange(40)), rng.choice(["add", "remove"])) for _ in range(60)]
    events += events[:5] + [(None, DAY(1), "add"), ("bad.test", None, "add")]
    urls = ["https://WWW.Bad.test/x", "http://a.sub.bad.test:80/", "ok.test/ads/x/y?q=1", "https://ok.test/adsx", "//u@ok.test/ads/",
            "https://other.test#f", "https://notbad.test/", None, "", "https:///"]
    covers = [{"bad.test"}, {"bad.test", "sub.bad.test"}, {"ok.test/ads", "ok.test/ads/x"}, set(), {"ok.test/ads"},
              {"other.test"}, set(), set(), set(), set()]
    captures = [(k, urls[k % len(urls)], None if k % 37 == 36 else DAY(k % 43), "x") for k in range(400)]
    got = url_filters.judge_captures(
        spark, spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, entry string"),
        spark.createDataFrame(events, "entry string, listed_at timestamp, action string"))

    def active(entry, at):
        past = [(when, action == "remove") for name, when, action in events if name == entry and when and when <= at]
        return bool(past) and not max(past)[1]

    want = {k: sorted(e for e in covers[k % len(urls)] if at and active(e, at)) for k, _, at, _ in captures}
    rows = got.collect()
    assert {r["page_id"]: r["entries"] for r in rows} == want
    assert all(r["listed"] == bool(r["entries"]) for r in rows) and len(rows) == len(captures)


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "a.test", DAY(1))], "page_id long, url string, fetched_at timestamp")
    events = spark.createDataFrame([], "entry string, listed_at timestamp, action string")
    assert url_filters.judge_captures(spark, captures, events).first()[:2] == (1, False)
    assert url_filters.judge_captures(spark, captures.limit(0), events).count() == 0
