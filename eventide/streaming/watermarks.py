"""The combined watermark of several merged streams, exact per row.

Spark takes the least watermark of all inputs as well, but once per
micro-batch and without showing it. Here the greatest time of each source
is kept from batch to batch, and every row gets the watermark that it sees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.eventtime import with_combined_watermark
from eventide.streaming.upsert import attempt_path, computed_once, read_batch, read_log

PROGRESS_SCHEMA = "source string, newest long"


def start_combined_watermark(
    merged: DataFrame, root: str, checkpoint: str, sources: Sequence[str], time_ms: str, available_now: bool = True
):
    """Write the rows of ``merged``, each once and named by ``source``, with their ``watermark_ms`` under ``root``.

    The stream must deliver rows in the order of ``seq`` across micro-batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        before = read_batch(batch.sparkSession, f"{root}/progress", batch_id - 1, PROGRESS_SCHEMA)
        rows = batch.where(F.col(time_ms).isNotNull())
        newest = {r["source"]: r["newest"] for r in before.collect()}  # one row per source
        marked = with_combined_watermark(rows, sources, time_ms, newest=newest)
        marked.write.mode("errorifexists").parquet(attempt_path(f"{root}/rows", batch_id))
        tops = before.union(rows.select("source", time_ms)).groupBy("source").agg(F.max("newest").alias("newest"))
        tops.write.mode("errorifexists").parquet(attempt_path(f"{root}/progress", batch_id))

    writer = merged.writeStream.foreachBatch(computed_once(write)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def marked_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows so far with the watermark that each has seen."""
    return read_log(spark, f"{root}/rows").drop("epoch")
