"""Jobs over the water-level sensor feeds.

``sensor_readings`` is the typed feed, ``sensor_lines`` the raw socket
lines (``id seconds level``) and ``sensor_csv`` a headerless CSV export.
Event time is ``ts`` seconds, handled as ``ts * 1000`` milliseconds.
Readings repeated with the same ``seq`` count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.alerts import jump_alerts
from eventide.operators.changelog import apply_changelog, sum_changelog
from eventide.operators.dedup import distinct_by
from eventide.operators.eventtime import (
    floor_start,
    lateness_route,
    seconds_to_ms,
    watermark,
    with_combined_watermark,
    with_max_before,
)
from eventide.operators.firings import window_firings
from eventide.operators.records import VALID, parse_sensor_csv, parse_sensor_lines
from eventide.operators.scan import prefix_scan, running_sum
from eventide.operators.setops import comap, tagged_union
from eventide.session import work_dir
from eventide.sinks.csv_table import append_csv, read_csv_table
from eventide.sources.replay import replay
from eventide.sources.tables import SCHEMAS, read_table

# The sensor selected by the single-sensor jobs unless told otherwise.
DEFAULT_SENSOR = "wl-00000"
# Name under which the parsed CSV table is registered.
CSV_TABLE_VIEW = "sensor_table"
# Name under which the reading stream is registered for relational queries.
READINGS_VIEW = "sensor_readings_view"

# Declared schema of the headerless sensor CSV table.
CSV_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
])

# Names of the typed and the raw feed once they are merged.
FEEDS = ("readings", "lines")

WINDOW_MS = 5000
DELAY_MS = 2000
LATENESS_MS = 3000
ALERT_THRESHOLD = 10


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed reading table."""
    return read_table(spark, data_dir, "sensor_readings")


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw socket lines with their parse outcome and typed fields."""
    return parse_sensor_lines(read_table(spark, data_dir, "sensor_lines"))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the raw lines that parse."""
    return parsed_lines(spark, data_dir).where(F.col("status") == VALID).select("seq", "id", "ts", "vc")


def parsed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines with their parse outcome and typed fields."""
    return parse_sensor_csv(read_table(spark, data_dir, "sensor_csv"))


# ---------------------------------------------------------------- parsing and quality


def ingest_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings ``seq, id, ts, vc`` from the valid raw lines."""
    return valid_lines(spark, data_dir)


def sensor_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per parse outcome."""
    return parsed_lines(spark, data_dir).groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def scan_csv_table(spark: SparkSession, data_dir: str, view: str = CSV_TABLE_VIEW) -> DataFrame:
    """The valid CSV lines as ``line_no, id, ts, vc``, registered as a temporary view."""
    table = parsed_csv(spark, data_dir).where(F.col("status") == VALID).select("line_no", "id", "ts", "vc")
    table.createOrReplaceTempView(view)
    return spark.table(view)


# ---------------------------------------------------------------- event-time windows


def _with_event_time(df: DataFrame) -> DataFrame:
    """Rows with a time that fits a long in milliseconds, as ``event_ms``; no window can hold others."""
    return df.withColumn("event_ms", seconds_to_ms(F.col("ts"))).where(F.col("event_ms").isNotNull())


def _readings_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _with_event_time(readings(spark, data_dir))
    return with_max_before(df, "event_ms", dedup=True)


def _routed(df: DataFrame, delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS) -> DataFrame:
    ws = floor_start(F.col("event_ms"), WINDOW_MS)
    return (
        df.withColumn("window_start_ms", ws)
        .withColumn("window_end_ms", ws + F.lit(WINDOW_MS))
        .withColumn("route", lateness_route(F.col("max_before"), F.col("window_end_ms"), delay_ms, lateness_ms))
    )


def watermark_bounded(spark: SparkSession, data_dir: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """The watermark each reading sees under a bounded out-of-orderness delay."""
    df = _readings_with_watermark(spark, data_dir)
    return df.select("seq", "event_ms", watermark(F.col("max_before"), delay_ms).alias("watermark_ms"))


def window_tumbling_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor per event-time window; readings after the window closed are not counted."""
    routed = _routed(_readings_with_watermark(spark, data_dir), lateness_ms=0)
    return (
        routed.where(F.col("route") == "ontime")
        .groupBy("id", "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def window_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final readings per sensor and window, counting late readings within the allowed lateness."""
    routed = _routed(_readings_with_watermark(spark, data_dir))
    return (
        routed.where(F.col("route") != "side")
        .groupBy("id", "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings too late even for the allowed lateness, as a separate output."""
    routed = _routed(_readings_with_watermark(spark, data_dir))
    return routed.where(F.col("route") == "side").select("seq", "id", "ts", "vc", "window_start_ms")


def late_rows_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event-time hour: readings, late readings and the late share."""
    routed = _routed(_readings_with_watermark(spark, data_dir))
    hourly = routed.withColumn("hour_start_ms", floor_start(F.col("event_ms"), 3_600_000)).where("hour_start_ms is not null")
    out = hourly.groupBy("id", "hour_start_ms").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("route") == "side", F.lit(1))).alias("late"),
    )
    return out.withColumn("late_share", F.col("late") / F.col("readings"))


def sensor_window_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per firing of each sensor window, re-firings included, from the raw lines."""
    df = _with_event_time(valid_lines(spark, data_dir))
    routed = _routed(with_max_before(df, "event_ms"))
    return window_firings(routed)


def sensor_union_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and parsed lines merged, each row with the minimum of the two inputs' watermarks."""
    left = readings(spark, data_dir).select("seq", "id", "ts", "vc")
    both = tagged_union(left, valid_lines(spark, data_dir), *FEEDS)
    marked = with_combined_watermark(_with_event_time(both), FEEDS, "event_ms", dedup=True)
    return marked.select("seq", "source", "id", "ts", "vc", "watermark_ms")


# ---------------------------------------------------------------- alerts


def sensor_jump_alert(spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Alerts ``seq, id, vc, baseline`` from the parsed raw lines."""
    return jump_alerts(valid_lines(spark, data_dir), threshold).select("seq", "id", "vc", "baseline")


def sensor_alert_counts_hourly(spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Alerts per sensor and event-time hour from the typed readings."""
    kept = readings(spark, data_dir).where(F.col("vc").isNotNull() & F.col("ts").isNotNull())
    alerts = jump_alerts(kept, threshold, dedup=True)
    hourly = alerts.withColumn("hour_start_ms", floor_start(seconds_to_ms(F.col("ts")), 3_600_000))
    return hourly.where(F.col("hour_start_ms").isNotNull()).groupBy("id", "hour_start_ms").agg(F.count(F.lit(1)).alias("alerts"))


# ---------------------------------------------------------------- running sums and changelogs


def running_keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the sensor's running level sum."""
    kept = readings(spark, data_dir).select("seq", "id", "vc").where(F.col("vc").isNotNull())
    out = prefix_scan(kept, "seq", [running_sum("vc_sum", "vc")], keys=["id"], dedup=True)
    return out.select("seq", "id", F.col("vc_sum").cast("bigint"))


def retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor's running level sum as ``+I``/``-U``/``+U`` changes."""
    kept = readings(spark, data_dir).select("seq", "id", "vc").where(F.col("vc").isNotNull())
    return sum_changelog(kept, ["id"], "seq", "vc", dedup=True)


def sensor_threshold_sum_changelog(spark: SparkSession, data_dir: str, minimum: int = 30) -> DataFrame:
    """Per sensor, the running sum of levels of at least ``minimum`` as a changelog."""
    kept = readings(spark, data_dir).select("seq", "id", "vc").where(F.col("vc") >= minimum)
    return sum_changelog(kept, ["id"], "seq", "vc", dedup=True)


def sensor_csv_sum_changelog(spark: SparkSession, data_dir: str, sensor_id: str = DEFAULT_SENSOR) -> DataFrame:
    """One sensor's running level sum over the CSV table, as a changelog."""
    table = scan_csv_table(spark, data_dir)
    one = table.where(F.col("id") == F.lit(sensor_id)).select("line_no", "id", "vc")
    return sum_changelog(one, ["id"], "line_no", "vc")


def table_aggregate_sum(spark: SparkSession, data_dir: str, minimum: int = 30) -> DataFrame:
    """Final sum of levels of at least ``minimum`` per sensor."""
    kept = distinct_by(readings(spark, data_dir).select("seq", "id", "vc").where(F.col("vc") >= minimum))
    return kept.groupBy("id").agg(F.sum("vc").cast("bigint").alias("vc_sum"))


def sensor_sum_changelog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sum changelog applied to a table keyed by sensor: each sensor's current total."""
    log = retract_changelog(spark, data_dir)
    return apply_changelog(log, ["id"], ["seq", "pos"], "vc_sum").select("id", "vc_sum")


def sensor_latest_reading_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's most recently arrived reading."""
    return latest_per_key(readings(spark, data_dir))


def latest_per_key(df: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (partial aggregation, no sort)."""
    latest = df.groupBy(key).agg(F.max_by(F.struct(order, "ts", "vc"), F.col(order)).alias("r"))
    return latest.select(key, F.col(f"r.{order}").alias(order), "r.ts", "r.vc")


def sensor_rows_for_id(spark: SparkSession, data_dir: str, sensor_id: str = DEFAULT_SENSOR) -> DataFrame:
    """One sensor's readings, selected relationally from the registered reading view."""
    readings(spark, data_dir).createOrReplaceTempView(READINGS_VIEW)
    # Copies agree in every column, so the filter comes first and only one sensor's rows are compared.
    return distinct_by(
        spark.sql(f"SELECT seq, id, ts, vc FROM {READINGS_VIEW} WHERE id = :sensor_id", args={"sensor_id": sensor_id})
    )


def sensor_filter_csv_insert(
    spark: SparkSession, data_dir: str, sensor_id: str = DEFAULT_SENSOR, target: str | None = None
) -> DataFrame:
    """Append one sensor's readings to a declared headerless CSV table and read the table back.

    The readings are registered as a view and selected relationally; the
    rows are checked against the table schema before the append. ``target``
    defaults to a new folder under the session's checkpoint folder.
    """

    target = target or work_dir(spark, "sensor_csv_table")
    rows = sensor_rows_for_id(spark, data_dir, sensor_id).select("id", "ts", "vc")
    append_csv(rows, target, CSV_SCHEMA)
    return read_csv_table(spark, target, CSV_SCHEMA)


def comap_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading levels and raw message values merged into ``(n, s)`` rows with fixed fillers."""

    levels = distinct_by(readings(spark, data_dir))
    texts = read_table(spark, data_dir, "click_messages")
    return comap(levels, F.col("vc"), texts, F.col("value"))


def stream_table_replay(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Replay the stored reading table as a stream in arrival order into parquet files and return what landed."""
    base = out or work_dir(spark, "sensor_replay")
    replay(
        readings(spark, data_dir),
        f"{base}/replay",
        lambda stream: stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .start(f"{base}/rows"),
    )
    return spark.read.schema(SCHEMAS["sensor_readings"]).parquet(f"{base}/rows")


# Level value a sensor reports when it is faulty.
FAULT_LEVEL = -1


def sensor_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event-time hour: readings, fault readings (level -1), missing levels and the fault share.

    Meant for watching the sensor fleet: a sensor whose fault share rises
    needs service before its levels can be trusted for alerts.
    """
    kept = distinct_by(readings(spark, data_dir)).where(F.col("ts").isNotNull())
    hourly = kept.withColumn("hour_start_ms", floor_start(seconds_to_ms(F.col("ts")), 3_600_000))
    out = hourly.where(F.col("hour_start_ms").isNotNull()).groupBy("id", "hour_start_ms").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("vc") == FAULT_LEVEL, F.lit(1))).alias("faults"),
        F.count(F.when(F.col("vc").isNull(), F.lit(1))).alias("missing"),
    )
    return out.withColumn("fault_share", F.col("faults") / F.col("readings"))
