"""Text lines written into one folder per bucket (such as the hour), in files of limited size.

A running total of bytes per bucket gives every line its file, so a file
is closed once it reaches the limit, however long or short its lines are.
Line breaks inside a line are written as ``\\n`` and backslashes as ``\\\\``;
``read_lines`` turns them back.

A stream writes what a trigger interval brings, which limits the age of a
file. Every micro-batch has its own folder; readers keep to the first
committed attempt of each, so a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.scan import prefix_scan, running_sum
from eventide.streaming.upsert import attempt_path, first_attempts

MAX_FILE_BYTES = 1 << 30


def escaped(line: Column) -> Column:
    """``line`` without line breaks."""
    return F.replace(F.replace(line, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescaped(line: Column) -> Column:
    """What ``escaped`` was given; a pair of backslashes never joins the letter after it."""
    parts = F.split(line, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def write_lines(
    df: DataFrame,
    path: str,
    line: str = "line",
    bucket: str = "bucket",
    order: str = "seq",
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write ``line`` in ``order`` into text files ``path/bucket=<value>/file=<number>/``.

    A file holds at most ``max_file_bytes`` and the rest of its last line.
    ``order`` must be unique within a bucket. Null lines are left out.
    """
    lines = df.select(F.col(order).alias("order"), F.col(bucket).alias("bucket"), escaped(F.col(line)).alias("value"))
    length = F.octet_length("value") + 1
    placed = prefix_scan(
        lines.where(F.col("value").isNotNull()), "order", [running_sum("before", length)], keys=["bucket"], inclusive=False
    ).withColumn("file", F.floor(F.coalesce("before", F.lit(0)) / max_file_bytes))
    (
        placed.repartition("bucket", "file")
        .sortWithinPartitions("bucket", "file", "order")
        .select("value", "bucket", "file")
        .write.mode("append")
        .partitionBy("bucket", "file")
        .text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``bucket, line`` of all lines under ``path``; no rows if nothing was written there."""
    reader = spark.read.option("lineSep", "\n")
    found = reader.text(path).columns
    if "bucket" not in found:
        return spark.createDataFrame([], "bucket string, line string")
    folders = {"epoch": T.LongType(), "attempt": T.StringType(), "bucket": T.StringType(), "file": T.LongType()}
    schema = T.StructType([T.StructField("value", T.StringType()), *(T.StructField(c, t) for c, t in folders.items() if c in found)])
    lines = reader.schema(schema).text(path)
    if "epoch" in found:
        lines = first_attempts(lines)
    return lines.select("bucket", unescaped(F.col("value")).alias("line"))


def start_rolling_lines(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    line: str = "line",
    bucket: str = "bucket",
    order: str = "seq",
    roll_interval: str = "15 minutes",
    max_file_bytes: int = MAX_FILE_BYTES,
    available_now: bool = False,
):
    """Stream ``line`` into hourly folders; files are closed at the trigger interval or the size limit."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_lines(batch, attempt_path(path, batch_id), line, bucket, order, max_file_bytes)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=roll_interval)
    return writer.start()
