"""Session settings and the shared folder for materialized state.

Jobs that must cut lineage, keep state between micro-batches or write
intermediate tables put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a task
retried on another machine finds the same files.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings a job needs for exact, skew-tolerant plans.  AQE re-plans joins at
# run time: it turns a join into a broadcast only when the measured shuffle
# output is below the broadcast threshold, and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, driver_memory: str = "8g", **conf: str
) -> SparkSession:
    """A session with the settings the jobs assume; for scripts and tests."""
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tideview/{name}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, name: str, source: str) -> str:
    """A folder under the checkpoint root kept across runs for one job and input."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tideview/{name}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
