"""Intermediate tables in the cluster's shared folder.

Writing a result and reading it back cuts its lineage, so a lost executor costs
the tasks it was running and no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantscope.session import new_run_dir


class Stages:
    """Tables of one run, each under a name of its own in a fresh folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
