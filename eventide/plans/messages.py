"""Jobs over the raw click message topic (``click_messages``) and its control topic (``rule_updates``)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.formatting import click_log_line, event_payload, hour_bucket, renderable_ms, utc_floor
from eventide.operators.joins import asof_latest
from eventide.operators.records import VALID, parse_click_messages
from eventide.session import work_dir
from eventide.sinks.kv import FileStore, read_store, upsert_latest
from eventide.sinks.rolling_text import write_lines
from eventide.sources.kafka import decode_values, to_records
from eventide.sources.tables import read_table

# Control values that select a routing branch; anything else drops the message.
RULE_ACTIONS = {"1": "add", "2": "subtract"}


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw click message table."""
    return read_table(spark, data_dir, "click_messages")


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with their parse outcome and typed fields."""
    return parse_click_messages(messages(spark, data_dir))


def valid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that parse into clicks."""
    return parsed_messages(spark, data_dir).where(F.col("status") == VALID)


def ingest_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks ``seq, name, url, ts_ms`` from the valid messages."""
    return valid_clicks(spark, data_dir).select("seq", "name", "url", "ts_ms")


def click_message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per broker hour and parse outcome."""
    df = parsed_messages(spark, data_dir).withColumn("hour_start", utc_floor("broker_ts", 3600))
    return df.groupBy("hour_start", "status").agg(F.count(F.lit(1)).alias("messages"))


def click_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, bucket, line``: each valid click as a log line and the hourly folder it belongs in."""
    df = valid_clicks(spark, data_dir).where(renderable_ms(F.col("ts_ms")))
    return df.select(
        "seq",
        hour_bucket(F.col("broker_ts")).alias("bucket"),
        click_log_line(F.col("name"), F.col("url"), F.col("ts_ms")).alias("line"),
    )


def click_log_rolling_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the log lines into hourly folders of text files and return them with their folder.

    The files hold no ``seq``. The lines are therefore kept as a table first,
    which the text files are written from and which is returned.
    """
    base = out or work_dir(spark, "click-log")
    click_log_lines(spark, data_dir).write.parquet(f"{base}/lines")
    lines = spark.read.schema("seq long, bucket string, line string").parquet(f"{base}/lines")
    write_lines(lines, f"{base}/files")
    return lines


def click_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, key, value``: each valid click rendered as an event string under its user's name."""
    df = valid_clicks(spark, data_dir).where(renderable_ms(F.col("ts_ms")))
    payload = event_payload(F.col("name"), F.col("url"), F.col("ts_ms"))
    return df.select("seq", F.col("name").alias("key"), payload.alias("value"))


def click_kv_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert each user's latest click into a file-backed key-value store and return the store's ``key, value``."""
    base = out or work_dir(spark, "click-store")
    upsert_latest(click_payloads(spark, data_dir), "key", "value", "seq", partial(FileStore, base))
    return read_store(spark, base)


def rule_broadcast_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message routed by the latest control rule before it: add, subtract or dropped."""
    data = messages(spark, data_dir).select("seq", "value").where(F.col("value").isNotNull())
    control = read_table(spark, data_dir, "rule_updates").select("seq", "rule")
    routed = asof_latest(data, control, "seq", "rule", "active_rule")
    action = F.when(F.col("active_rule") == "1", F.lit(RULE_ACTIONS["1"])).when(
        F.col("active_rule") == "2", F.lit(RULE_ACTIONS["2"])
    )
    return routed.select("seq", "value", action.alias("action")).where(F.col("action").isNotNull())


def topic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, value``: message values as text, tombstones skipped."""
    return messages(spark, data_dir).select("seq", "value").where(F.col("value").isNotNull())


def topic_value_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor line as a keyless topic record, decoded back to its text."""

    lines = read_table(spark, data_dir, "sensor_lines")
    return decode_values(to_records(lines, "line"))
