"""Safe replacement of a table stored as Parquet without a transaction log.

A table lives in a folder. Each write goes to a new ``v=<id>/data`` folder; only
after the write has committed (and, when asked, proven non-empty) does it become a
version, by a ``published/<number>`` marker with the next number. Readers take the
highest number, so they see either the old rows or the new ones, never a mix or none,
and a failed write leaves the previous version readable. The catalog name moves after
the marker, so both always show the version published last. Data folders are never
rewritten, which also makes it safe to read the current version and write its
replacement in one plan.

A job that builds on the current version says which one (``base``). If another job
has published since, ``PublishConflict`` is raised and the job merges again.

A job that adds little to a large table may ``append`` its rows instead. They become a
version too, but only they are written: readers take the last whole version and the
rows appended since. Several additions can later be replaced by one that holds them all.
The catalog name moves with the next whole version.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class VersionedTable:
    """A table folder plus, optionally, the catalog name it is registered under."""

    root: str
    name: str | None = None
    fmt: str = "parquet"

    def version_path(self, version: str) -> str:
        return f"{self.root.rstrip('/')}/v={version}/data"

    def marker_path(self, number: int | str) -> str:
        return f"{self.root.rstrip('/')}/published/{number}"


class PublishConflict(RuntimeError):
    """Another job has published the table since this one read it."""


@dataclass(frozen=True)
class Published:
    """The version published last: its number, the last whole version and what was appended since, in order."""

    number: int = 0
    location: str | None = None
    appended: tuple[str, ...] = ()
    whole: int = 0  # number of the last whole version
    spans: tuple[tuple[int, int], ...] = ()  # first and last of the versions that each addition stands for

    def with_additions(self, number: int, added: list[tuple[int, int, str]]) -> Published:
        """Version ``number``, with more additions; those that a wider one stands for are left out."""
        every = [(*span, location) for span, location in zip(self.spans, self.appended)] + added
        seen: list[tuple[int, int, str]] = []
        for addition in sorted(every, key=lambda x: (x[0], -x[1])):
            if addition[0] > self.whole and (not seen or addition[1] > seen[-1][1]):
                seen.append(addition)
        return replace(self, number=number, appended=tuple(x[2] for x in seen), spans=tuple(x[:2] for x in seen))


# Marks a location as rows that were appended; "+3-9" are those that stand for the versions 3 to 9.
_APPENDED = r"^\+([0-9]+-[0-9]+)?\t"


def published(spark: SparkSession, table: VersionedTable) -> Published:
    """What readers of the table see now."""
    try:
        markers = spark.read.text(table.marker_path("*"))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return Published()
        raise
    # Each marker holds "<number>\t<location>".
    parts = F.split("value", "\t", 2)
    entry, partial = F.struct(parts[0].cast("long").alias("number"), parts[1].alias("location")), parts[1].rlike(_APPENDED)
    found = markers.agg(F.max(F.when(~partial, entry)).alias("whole"), F.max(entry["number"]).alias("number"),
                        F.collect_list(F.when(partial, entry)).alias("appended")).first()
    if found["number"] is None:
        return Published()
    since, location = found["whole"] or (0, None)
    additions = []
    for number, marked in found["appended"]:
        span, place = marked.removeprefix("+").split("\t", 1)
        first, last = span.split("-") if span else (number, number)
        additions.append((int(first), int(last), place))
    return Published(location=location, whole=since).with_additions(found["number"], additions)


def current_version(spark: SparkSession, table: VersionedTable) -> tuple[int, str | None]:
    """Number of the version published last and location of the last whole one; (0, None) when there is none."""
    found = published(spark, table)
    return found.number, found.location


def read_current(spark: SparkSession, table: VersionedTable, schema: StructType | None = None) -> DataFrame | None:
    """The current rows, or None when the table has never been published."""
    _, location = current_version(spark, table)
    if location is None:
        return None
    reader = spark.read.format(table.fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def read_all(spark: SparkSession, table: VersionedTable) -> DataFrame | None:
    """The last whole version and all rows appended since, or None when nothing was ever written."""
    now = published(spark, table)
    places = [*([now.location] if now.location else []), *now.appended]
    return spark.read.format(table.fmt).load(places) if places else None


def seed(spark: SparkSession, table: VersionedTable, location: str) -> None:
    """Make existing data the first version. The catalog name stays as it is until a job publishes."""
    _mark_published(spark, table, 1, location)


def _mark_published(spark: SparkSession, table: VersionedTable, number: int, location: str) -> None:
    marker = spark.range(1).select(F.lit(f"{number}\t{location}").alias("value"))
    try:
        marker.coalesce(1).write.mode("errorifexists").text(table.marker_path(number))
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        raise PublishConflict(f"version {number} of {table.root} exists") from error


def append(spark: SparkSession, rows: DataFrame, table: VersionedTable) -> Published | None:
    """Add ``rows`` to what readers see and write nothing else; None if there are none."""
    location = write_addition(spark, rows, table)
    return None if location is None else show_addition(spark, table, location, published(spark, table))


def write_addition(spark: SparkSession, rows: DataFrame, table: VersionedTable) -> str | None:
    """Write ``rows`` where readers do not see them yet; None if there are none."""
    location = table.version_path(uuid.uuid4().hex)
    observed, observation = counted(rows, "append")
    observed.write.mode("errorifexists").format(table.fmt).save(location)
    return None if observation.get["rows"] == 0 else location


def show_addition(spark: SparkSession, table: VersionedTable, location: str, now: Published, replaced: int = 0) -> Published:
    """Let readers see rows that were written, and return the table as it is then.

    ``now`` is how the caller last saw it; the markers are only read again if another job has published since.
    The rows stand for the last ``replaced`` additions in it, if any.
    """
    span = (now.spans[-replaced][0], now.spans[-1][1]) if replaced else None
    while True:
        number = now.number + 1
        mark = "+{}-{}".format(*span) if span else "+"
        try:
            _mark_published(spark, table, number, f"{mark}\t{location}")
        except PublishConflict:
            now = published(spark, table)  # another job was faster; the rows hold whatever it published
            continue
        return now.with_additions(number, [(*(span or (number, number)), location)])


def counted(rows: DataFrame, label: str = "rows") -> tuple[DataFrame, Observation]:
    """``rows`` with a row count observed by whatever action later runs over them."""
    observation = Observation(f"{label}_{uuid.uuid4().hex}")
    return rows.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def publish(spark: SparkSession, rows: DataFrame, table: VersionedTable, allow_empty: bool = False,
            options: dict[str, str] | None = None, required: Observation | None = None,
            base: int | None = None) -> str | None:
    """Write ``rows`` as a new version and switch readers to it.

    Returns the new data location, or None when the table keeps its previous
    rows exactly: when ``rows`` was empty and ``allow_empty`` is false, or when
    ``required`` (a count observed on some input of ``rows``, see
    :func:`counted`) saw no rows. Counts are observed during the write, so no
    second job reads anything back. With ``base``, the number of the version that
    ``rows`` builds on, the new one is only published if that is still current.
    """
    location = table.version_path(uuid.uuid4().hex)
    observed, observation = counted(rows, "publish")
    writer = observed.write.mode("errorifexists").format(table.fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(location)
    if not allow_empty and observation.get["rows"] == 0:
        return None
    if required is not None and required.get["rows"] == 0:
        return None
    number, _ = current_version(spark, table)
    if base is not None and number != base:
        raise PublishConflict(f"{table.root} is at version {number}, not {base}")
    _mark_published(spark, table, number + 1, location)
    register_table(spark, table, location)
    return location


def register_table(spark: SparkSession, table: VersionedTable, location: str) -> None:
    """Point the catalog name, if any, at ``location`` (create it or move it).

    Only external tables are moved; a managed table of the same name is an error,
    since repointing it would orphan its data. If another job creates the name
    first, the table is moved instead.
    """
    if not table.name:
        return
    name = table.name
    if not spark.catalog.tableExists(name):
        try:
            spark.sql(f"CREATE TABLE {name} USING {table.fmt} LOCATION '{location}'")
            return
        except AnalysisException as error:
            if "TABLE_OR_VIEW_ALREADY_EXISTS" not in str(error):
                raise
    if spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; choose another name")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {name}")
