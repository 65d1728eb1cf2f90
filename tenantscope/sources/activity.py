"""Loading the activity (audit) log in the report's shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantscope import schemas

_ZONE_SUFFIX = r"([zZ]|[+-]\d{2}(:?\d{2})?)$"
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?" + r"(" + _ZONE_SUFFIX[:-1] + r")?$"


def parse_utc_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is UTC; anything else is NULL."""
    trimmed = F.trim(text)
    # Only a time of day can have a zone: the end of a bare date looks like one.
    timed = F.when(trimmed.rlike(r":\d{2}"), trimmed).otherwise(F.concat(F.substring(trimmed, 1, 10), F.lit("T00:00")))
    zoned = F.when(timed.rlike(r":\d{2}.*" + _ZONE_SUFFIX), timed).otherwise(F.concat(timed, F.lit("Z")))
    return F.when(trimmed.rlike(_ISO_INSTANT), F.try_to_timestamp(zoned))


def read_activity_log(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw log under the declared schema.

    ``fmt`` is ``table`` (``source`` is a catalog name), ``parquet``, ``csv``
    (with a header row) or ``json`` (JSON lines); any other name (``delta``,
    ``orc``...) is read with that data source and conformed. Text formats read
    every column as text first, so a malformed time becomes NULL instead of
    failing the read or dropping the row.
    """
    if fmt == "table":
        return _conform_raw(spark.table(source))
    if fmt == "parquet":
        return spark.read.schema(schemas.ACTIVITY_LOG_SCHEMA).parquet(source)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.ACTIVITY_LOG_SCHEMA])
    if fmt == "csv":
        raw = spark.read.schema(text_schema).option("header", True).option("mode", "PERMISSIVE").csv(source)
    elif fmt == "json":
        raw = spark.read.schema(text_schema).option("mode", "PERMISSIVE").json(source)
    else:
        return _conform_raw(spark.read.format(fmt).load(source))
    return _conform_raw(raw)


def _conform_raw(raw: DataFrame) -> DataFrame:
    columns = []
    for field in schemas.ACTIVITY_LOG_SCHEMA:
        col = F.col(field.name) if field.name in raw.columns else F.lit(None)
        source_type = raw.schema[field.name].dataType if field.name in raw.columns else T.NullType()
        if isinstance(field.dataType, T.TimestampType) and isinstance(source_type, T.StringType):
            col = parse_utc_instant(col)
        elif isinstance(field.dataType, T.BooleanType) and isinstance(source_type, T.StringType):
            col = F.lower(F.trim(col)).try_cast("boolean")
        columns.append(col.cast(field.dataType).alias(field.name))
    return raw.select(*columns)


def as_report_events(log: DataFrame) -> DataFrame:
    """The report's five columns: Timestamp, Actor, Operation, WorkspaceId, ItemId."""
    return log.select(
        F.col("event_time").alias("Timestamp"),
        F.col("actor").alias("Actor"),
        F.col("operation").alias("Operation"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("item_id").alias("ItemId"),
    )


def load_activity_log(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Activity events in the report shape with declared types; every row is kept."""
    return as_report_events(read_activity_log(spark, source, fmt))
