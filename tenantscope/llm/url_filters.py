"""URL filters whose lists change over time.

A list is a table of dated events that add or remove entries. Each entry's events
become validity intervals, and an as-of join judges every capture by the entries
that were active when it was fetched. An entry is a host, which covers its
subdomains, or a host with the first parts of a path.

Of an entry's events at the same time, a removal counts last. Events without an
entry or a time are left out, and repeated events count once. Captures without a URL or a
time match nothing. Ids of captures must be unique. Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantscope.llm.staging import Stages


def address(url: Column) -> Column:
    """Host and path of a URL: lower-case host without user, port, "www." and final dot; no query or fragment."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//", "")
    place = F.regexp_extract(bare, r"^[^?#]*", 0)
    host = F.lower(F.regexp_extract(place, r"^(?:[^/@]*@)?([^/:]*)", 1))
    host = F.regexp_replace(host, r"^www\.|\.$", "")
    path = F.regexp_replace(F.regexp_extract(place, r"^[^/]*(/.*)$", 1), "/+$", "")
    return F.struct(host.alias("host"), path.alias("path"))


def covering_entries(place: Column) -> Column:
    """All entries that would cover an address: its host, each parent domain, and its host with each part of the path."""
    labels, parts = F.split(place["host"], r"\."), F.split(place["path"], "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(2), F.size(parts)), lambda k: F.concat(place["host"], F.array_join(F.slice(parts, 1, k), "/"))))
    return F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def entry_intervals(events: DataFrame) -> DataFrame:
    """(entry, active_from, active_until) from events (entry, listed_at, action); an open end is null."""
    place = address(F.col("entry"))
    clean = events.select(F.concat(place["host"], place["path"]).alias("entry"), "listed_at",
                          (F.lower("action") == "remove").alias("removed"))
    clean = clean.where("entry <> '' AND listed_at IS NOT NULL").groupBy("entry", "listed_at").agg(
        F.max(F.coalesce("removed", F.lit(False))).alias("removed"))
    by_time = Window.partitionBy("entry").orderBy("listed_at")
    changes = clean.withColumn("before", F.lag("removed", 1, True).over(by_time)).where("removed <> before")
    return changes.withColumn("active_until", F.lead("listed_at").over(by_time)).where("NOT removed").select(
        "entry", F.col("listed_at").alias("active_from"), "active_until")


def judge_captures(spark: SparkSession, captures: DataFrame, events: DataFrame, id_column: str = "page_id",
                   url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """One row per capture: its id, whether it was listed when fetched, and the entries that covered it."""
    stages = Stages(spark, "url_filters")
    # A written table, so that adaptive execution can split the captures of a busy host.
    intervals = stages.keep("intervals", entry_intervals(events))
    seen = captures.select(F.col(id_column).alias("id"), address(F.col(url_column)).alias("place"),
                           F.col(time_column).alias("at"))
    keys = seen.where("place.host <> '' AND at IS NOT NULL").select(
        "id", "at", F.explode(covering_entries(F.col("place"))).alias("entry"))
    active = (F.col("at") >= F.col("active_from")) & (F.col("active_until").isNull() | (F.col("at") < F.col("active_until")))
    hits = keys.join(intervals, "entry").where(active).groupBy("id").agg(F.sort_array(F.collect_set("entry")).alias("entries"))
    return seen.select("id").join(hits, "id", "left").select(
        F.col("id").alias(id_column), F.col("entries").isNotNull().alias("listed"),
        F.coalesce("entries", F.array().cast("array<string>")).alias("entries"))
