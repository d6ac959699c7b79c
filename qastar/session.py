"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings applied to the session a job runs in. Timestamps are instants and
# every calendar rule (year, month) is taken in UTC; Parquet timestamps are
# written as INT64 microseconds so that files carry min/max statistics.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, microsecond Parquet timestamps and adaptive execution."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Jobs write intermediate tables and checkpoints below it. A cluster names it
    in ``spark.checkpoint.dir``; only a local session without one gets a fresh
    folder of its own, which is also registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a random child folder; share its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="qastar-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the shared folder for one job run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_dir(spark)}/qastar-runs/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored rows.

    This cuts the lineage: a lost executor re-reads files instead of computing
    the steps before them again.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
