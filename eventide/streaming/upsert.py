"""Idempotent keyed tables maintained from micro-batches.

Without a transactional table format, a keyed table is kept as a log of
per-batch upserts. Each micro-batch writes its changed rows once, to a
new folder ``epoch=<batch id>/attempt=<time and random id>``; nothing is ever
overwritten or deleted. A failed attempt leaves no committed data files,
so readers do not see it; if a batch is retried after its rows were
committed, readers keep to the first committed attempt, whatever the
later one holds. Readers then take the latest row per key (by a given
order, or else by epoch), which is the table's current state. Compaction into a single snapshot is
a batch job over the same folders.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported one)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def attempt_path(root: str, batch_id: int) -> str:
    """A folder no earlier write used, for this batch's rows."""
    return f"{root.rstrip('/')}/epoch={batch_id}/attempt=t{time.time_ns():020d}-{uuid.uuid4().hex}"


def first_attempts(log: DataFrame) -> DataFrame:
    """The rows of the first committed attempt of every ``epoch``, without ``attempt``."""
    first = log.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    # One short row per micro-batch; the rows themselves stay where they are.
    return log.join(F.broadcast(first), ["epoch", "attempt"], "left_semi").drop("attempt")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """Committed rows of every batch, one attempt per batch; keeps the ``epoch`` column."""
    return first_attempts(spark.read.parquet(root))


def last_batch(spark: SparkSession, root: str) -> int:
    """The id of the last batch with rows under ``root``."""
    return spark.read.parquet(root).agg(F.max("epoch")).first()[0]


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: str | None = None) -> DataFrame:
    """Committed rows of one batch, of its first attempt; none for a batch before the first."""
    path = f"{root.rstrip('/')}/epoch={batch_id}"
    if schema and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(f"{schema}, attempt string") if schema else spark.read
    rows = reader.parquet(path)
    return rows.where(F.col("attempt") == rows.agg(F.min("attempt")).first()[0]).drop("attempt")


def computed_once(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the micro-batch while ``write`` reads it several times."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def upsert_batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch's rows once under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.write.mode("errorifexists").parquet(attempt_path(path, batch_id))

    return write


def read_upsert_table(
    spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[Column] | None = None
) -> DataFrame:
    """The current table: per key, the greatest row by ``order`` and then epoch, so a late redelivery replaces nothing newer."""
    log = read_log(spark, path)
    rank = [*(c.desc() for c in (order or [])), F.col("epoch").desc()]
    w = Window.partitionBy(*keys).orderBy(*rank)
    return log.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r", "epoch")


def run_bounded(query) -> None:
    """Block until an ``availableNow`` query has consumed its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
