"""The running leader (user with most visits so far) on a stream.

Per-user running counts come from the stateful processor
(``stateful.running_count_stream``). The leader is a prefix maximum over
all users in ``seq`` order, so each micro-batch combines the bucketed
prefix scan over its own rows with the leader carried from the batches
before it (one row, ``_carry``), and writes its rows and the new carry
once per attempt. The stream must deliver rows in ``seq`` order across
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import prefix_scan, running_max
from eventide.streaming.upsert import attempt_path, computed_once, path_exists, read_log

_BEST = "struct<visits:bigint,seq:bigint,name:string>"


def _carried(spark: SparkSession, root: str, batch_id: int):
    carry = f"{root}/_carry"
    if not path_exists(spark, carry):
        return None
    row = read_log(spark, carry).where(F.col("epoch") < batch_id).agg(F.max_by("best", "epoch").alias("b")).first()
    return None if row is None else row["b"]


def leader_writer(root: str):
    """A ``foreachBatch`` function turning running counts ``seq, name, visits`` into leader rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = _carried(spark, root, batch_id)
        best = prefix_scan(batch, "seq", [running_max("__best", F.struct("visits", "seq", "name"))])
        if carried is not None:
            prior = F.struct(
                F.lit(carried["visits"]).cast("bigint").alias("visits"),
                F.lit(carried["seq"]).cast("bigint").alias("seq"),
                F.lit(carried["name"]).alias("name"),
            )
            best = best.withColumn("__best", F.greatest(F.col("__best").cast(_BEST), prior))
        rows = best.select("seq", F.col("__best.name").alias("leader"), F.col("__best.visits").alias("visits"))
        rows.write.mode("errorifexists").parquet(attempt_path(f"{root}/rows", batch_id))
        top = best.agg(F.max("__best").alias("b")).first()["b"]
        new = top if top is not None else carried
        spark.createDataFrame([(new,)], f"best {_BEST}").write.mode("errorifexists").parquet(
            attempt_path(f"{root}/_carry", batch_id)
        )

    return write


def start_leader(counts: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    writer = counts.writeStream.foreachBatch(computed_once(leader_writer(root))).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def leader_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, f"{root}/rows").drop("epoch")
