"""Structured Streaming forms of the jobs.

Each function takes a streaming DataFrame (any source with the table's
schema: a file folder, a topic decoded with ``sources.kafka``) and either
returns a streaming DataFrame or starts a query writing to a sink with a
checkpoint. Batch and stream forms share the same column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.formatting import utc_floor
from eventide.operators.changelog import apply_changelog
from eventide.operators.records import VALID, parse_click_messages, parse_sensor_lines, quarantine
from eventide.operators.words import tokenize
from eventide.streaming.stateful import sum_changelog_stream
from eventide.streaming.upsert import attempt_path, computed_once, read_log, upsert_batch_writer


def word_counts_stream(lines: DataFrame) -> DataFrame:
    """Running ``word, count`` over a line stream (emit in update mode)."""
    return tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_word_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Upsert changed word counts into a keyed table every micro-batch."""
    writer = (
        word_counts_stream(lines)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch_writer(table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def distinct_clicks_stream(clicks: DataFrame) -> DataFrame:
    """Each click once: the set of seen ``seq`` values lives in the state store."""
    return clicks.dropDuplicates(["seq"])


def start_distinct_clicks(clicks: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append each click once to a parquet table; the file sink and the state commit together."""
    writer = distinct_clicks_stream(clicks).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def start_user_totals(clicks: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Upsert each user's changed visit total every micro-batch; copies across batches count once."""
    totals = (
        distinct_clicks_stream(clicks.select("seq", "name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(upsert_batch_writer(table)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_level_sums(readings: DataFrame, table: str, checkpoint: str, minimum: int = 30, available_now: bool = True):
    """Upsert each sensor's changed sum of levels of at least ``minimum`` every micro-batch; copies count once."""
    kept = readings.select("seq", "id", "vc").where(F.col("vc") >= minimum).dropDuplicates(["seq"])
    sums = kept.groupBy("id").agg(F.sum("vc").cast("bigint").alias("vc_sum"))
    writer = sums.writeStream.outputMode("update").foreachBatch(upsert_batch_writer(table)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_latest_readings(readings: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Merge each micro-batch's latest reading per sensor into a keyed table.

    Read it with ``read_upsert_table(..., ["id"], order=[F.col("seq")])``.
    """

    def latest(batch: DataFrame) -> DataFrame:
        return batch.groupBy("id").agg(F.max_by(F.struct("seq", "ts", "vc"), F.col("seq")).alias("r")).select(
            "id", "r.seq", "r.ts", "r.vc"
        )

    writer = readings.writeStream.foreachBatch(upsert_batch_writer(table, latest)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def valid_clicks_stream(messages: DataFrame) -> DataFrame:
    """Typed clicks from a message stream; rejects are available via ``quarantine_stream``."""
    parsed = parse_click_messages(messages)
    return parsed.where(F.col("status") == VALID).select("seq", "name", "url", "ts_ms")


def quarantine_stream(messages: DataFrame) -> DataFrame:
    parsed = parse_click_messages(messages)
    return parsed.where(F.col("status") != VALID).select("seq", "value", F.col("status").alias("reason"))


def valid_sensor_lines_stream(lines: DataFrame) -> DataFrame:
    parsed = parse_sensor_lines(lines)
    return parsed.where(F.col("status") == VALID).select("seq", "id", "ts", "vc")


def event_time_url_counts(clicks: DataFrame, size: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Views per URL per event-time window, emitted once when the watermark closes the window."""
    timed = clicks.where(F.col("ts_ms").isNotNull() & F.col("url").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("ts_ms")
    )
    return (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", size), "url")
        .agg(F.count(F.lit(1)).alias("views"))
        .select(
            "url",
            F.unix_millis(F.col("window.start")).alias("window_start_ms"),
            F.unix_millis(F.col("window.end")).alias("window_end_ms"),
            "views",
        )
    )


def pv_uv_arrival_stream(clicks: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Page views and exact distinct users per arrival-time window, emitted once each window closes.

    Copies share ``seq`` and arrival time, so deduplicating on both under
    the arrival-time watermark keeps the dedup state bounded. Users are
    counted exactly by first aggregating per (window, user), then per
    window: two chained stateful aggregations in append mode, which hold
    one row per user and open window instead of a set per window.
    """
    once = clicks.withWatermark("arrival_ts", "0 seconds").dropDuplicates(["seq", "arrival_ts"])
    per_user = once.groupBy(F.window("arrival_ts", size).alias("w"), "name").agg(F.count(F.lit(1)).alias("views"))
    per_window = per_user.groupBy("w").agg(F.sum("views").alias("pv"), F.count("name").alias("uv"))
    return per_window.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("pv").cast("bigint").alias("pv"),
        "uv",
        F.when(F.col("uv") > 0, F.col("pv") / F.col("uv")).alias("views_per_user"),
    )


def start_changelog_merge(readings: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Apply the running-sum changelog of each micro-batch to a table keyed by sensor.

    The changelog comes from the stateful processor (state survives
    restarts); each batch's changes are folded to the latest value per
    sensor and written as that batch's upsert, so replaying a batch
    rewrites the same rows.
    """
    changes = sum_changelog_stream(readings.dropDuplicates(["seq"]).where(F.col("vc").isNotNull()))
    writer = changes.writeStream.foreachBatch(
        upsert_batch_writer(table, lambda batch: apply_changelog(batch, ["id"], ["seq", "pos"], "vc_sum"))
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_hourly_uv_sketches(clicks: DataFrame, table: str, checkpoint: str, lg_k: int = 16,
                             available_now: bool = True):
    """Per arrival hour, each micro-batch's exact views and an HLL sketch of its users.

    Copies share ``seq`` and arrival time and are dropped under an
    arrival-time watermark (bounded state). Sketches are mergeable, so the
    hour's estimate is the union of its batches' sketches
    (``read_hourly_uv``) with the same accuracy as one sketch over the hour.
    """
    once = clicks.withWatermark("arrival_ts", "1 hour").dropDuplicates(["seq", "arrival_ts"])

    def per_batch(batch: DataFrame) -> DataFrame:
        hourly = batch.select("name", "arrival_ts", utc_floor("arrival_ts", 3600).alias("hour_start"))
        return hourly.groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg("name", lg_k).alias("sketch"), F.max("arrival_ts").alias("newest")
        )

    writer = once.writeStream.foreachBatch(upsert_batch_writer(table, per_batch)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_uv(spark, table: str, with_open_hour: bool = False) -> DataFrame:
    """``hour_start, pv, uv_approx`` of each hour that is over, or also of the one under way, from the per-batch sketches."""
    parts = read_log(spark, table)
    if not with_open_hour:
        parts = parts.where(F.col("hour_start") < utc_floor(parts.agg(F.max("newest")).scalar(), 3600))
    merged = parts.groupBy("hour_start").agg(F.sum("pv").alias("pv"), F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        "hour_start", F.col("pv").cast("bigint").alias("pv"), F.hll_sketch_estimate("sketch").cast("double").alias("uv_approx")
    )


def rows_for_id_stream(readings: DataFrame, sensor_id: str, view: str = "sensor_readings_stream") -> DataFrame:
    """One sensor's readings from a reading stream registered as a view and queried with SQL (append only)."""
    readings.dropDuplicates(["seq"]).createOrReplaceTempView(view)
    return readings.sparkSession.sql(
        f"SELECT seq, id, ts, vc FROM {view} WHERE id = :sensor_id", args={"sensor_id": sensor_id}
    )


def start_ingest(records: DataFrame, parser: Callable[[DataFrame], DataFrame], key: str, raw: str,
                 fields: list[str], root: str, checkpoint: str, available_now: bool = True):
    """Parse a raw feed per micro-batch into ``root/valid`` and ``root/quarantine`` (key, raw text, reason).

    Both outputs of a batch are written once per attempt; readers use
    ``read_log``, so a restart from ``checkpoint`` neither loses nor repeats
    a record.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parser(batch)
        parsed.where(F.col("status") == VALID).select(key, *fields).write.mode("errorifexists").parquet(
            attempt_path(f"{root}/valid", batch_id)
        )
        quarantine(parsed, key, raw).write.mode("errorifexists").parquet(attempt_path(f"{root}/quarantine", batch_id))

    writer = records.writeStream.foreachBatch(computed_once(write)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
