"""Session settings and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Rows per bucket for order-dependent scans; see tideline.plans.ordered.
ROWS_PER_BUCKET_CONF = "tideline.scan.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 1 << 21


def build_session(master: str = "local[*]", app_name: str = "tideline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, Arrow)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, str(v))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def rows_per_bucket(spark: SparkSession) -> int:
    """Target rows per scan bucket, from the session (tunable per cluster)."""
    return int(spark.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by spark.checkpoint.dir.

    When the setting is missing and the session runs in local mode, a private
    folder is created and recorded in the session so later calls agree.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="tideline-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run's outputs."""
    base = shared_dir(spark).replace("file:", "")
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    return path
