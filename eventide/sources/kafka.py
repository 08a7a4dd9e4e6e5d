"""Topic input and output as Spark's Kafka connector expects it.

A topic stream is read with ``subscribe`` and a consumer group id, starts
at the latest offsets unless told otherwise, and resumes from its
checkpoint after a restart (Spark tracks offsets in the checkpoint, not
in the group). Values are decoded from UTF-8. Publishing writes keyless
records whose value is the line's UTF-8 bytes; the sink delivers at least
once, so a restart may repeat messages.

The connector package must be on the cluster's classpath; the record
shaping functions below work on any DataFrame and are what the jobs test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    group_id: str,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Streaming read of one topic's records."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group_id)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def decode_values(records: DataFrame, *keep: str) -> DataFrame:
    """``*keep, value``: record values as UTF-8 text, tombstones (null values) skipped."""
    return records.where(F.col("value").isNotNull()).select(*keep, F.decode(F.col("value"), "UTF-8").alias("value"))


def to_records(df: DataFrame, value: Column | str) -> DataFrame:
    """Keyless records (``key`` null, ``value`` the text's UTF-8 bytes) ready for the Kafka sink."""
    v = F.col(value) if isinstance(value, str) else value
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(v, "UTF-8").alias("value"))


def publish(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Start a streaming write of keyless records to ``topic`` (at least once)."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
