"""Session settings shared by every job.

Times are computed in UTC, adaptive execution is on (it coalesces small
shuffle partitions, splits skewed join partitions and turns joins into
broadcasts only when a side's measured size is below the threshold), and
streaming state lives in RocksDB so large keyed state spills to disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "eventide", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on (no web UI is started)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    use_rocksdb_state(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable options to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Jobs that write tables, stream checkpoints or lineage cuts put them
    here. The root is ``spark.checkpoint.dir``, or else the folder given to
    ``SparkContext.setCheckpointDir``; the job fails loudly without either
    instead of falling back to a machine-local folder that other executors
    could not see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return f"{root.rstrip('/')}/eventide/{purpose}-{uuid.uuid4().hex[:12]}"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (needed by ``transformWithStateInPandas``; spills to disk).

    The provider is recorded in a query's checkpoint when it first starts,
    so this must run before a new query is started.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
