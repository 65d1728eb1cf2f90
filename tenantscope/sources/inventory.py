"""Reading a stored connection inventory in its fixed 18-column shape."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope import schemas


def conform_inventory(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give rows the 18 inventory columns, in order and with the declared types.

    Columns an older table lacks are NULL; other columns are dropped unless
    named in ``keep``, which are carried after the 18.
    """
    present = set(rows.columns)
    return rows.select(*[
        (F.col(field.name) if field.name in present else F.lit(None)).cast(field.dataType).alias(field.name)
        for field in schemas.INVENTORY_SCHEMA
    ], *keep)


def empty_inventory(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.INVENTORY_SCHEMA)


def _is_missing_path(error: AnalysisException) -> bool:
    condition = getattr(error, "getCondition", lambda: None)() or ""
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(error)


def load_inventory_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet inventory; an absent path reads as an empty inventory.

    Any other failure (a corrupt file, a permission error) propagates, so a
    broken table is never mistaken for an empty one.
    """
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if _is_missing_path(error):
            return empty_inventory(spark)
        raise
    return conform_inventory(stored)
