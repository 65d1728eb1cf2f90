"""Session construction and the shared folder used for job state."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

# Settings the jobs are tuned for: UTC rendering, adaptive execution (runtime
# partition coalescing, skew-join splitting and size-checked broadcast
# conversion), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tenantscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """Shared folder for tables, stream checkpoints and staged versions.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset the
    catalog's warehouse folder is used, which is shared storage as well.
    """
    try:
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    except PySparkNotImplementedError:
        # Sessions without a local SparkContext (Spark Connect) only expose the configuration.
        checkpoint_dir = None
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the state root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{state_root(spark)}/tenantscope/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
