"""Water levels over time: hourly summaries, high-water episodes and one history from all feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.formatting import MAX_RENDERABLE_MS, MIN_RENDERABLE_MS
from eventide.operators.dedup import distinct_by
from eventide.operators.eventtime import floor_start
from eventide.operators.records import VALID, quarantine
from eventide.operators.scan import prefix_scan, running_count, running_max
from eventide.plans.sensors import parsed_csv, parsed_lines, readings
from eventide.session import work_dir
from eventide.sinks.builds import latest_build, write_build
from eventide.sources.tables import read_table

FAULT = -1
HIGH_WATER = 30


def measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a time and a level that is not a sensor fault."""
    return readings(spark, data_dir).where(F.col("ts").isNotNull() & (F.col("vc") != FAULT))


def sensor_level_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest, mean and last level of each sensor in each event-time hour."""
    hourly = measured(spark, data_dir).withColumn("hour_start", floor_start(F.col("ts"), 3600))
    return distinct_by(hourly.where(F.col("hour_start").isNotNull())).groupBy("id", "hour_start").agg(
        F.count("*").alias("readings"),
        F.min("vc").alias("min_level"),
        F.max("vc").alias("max_level"),
        F.avg("vc").alias("avg_level"),
        F.max_by("vc", F.struct("ts", "seq")).alias("last_level"),
    )


def high_water_episodes(spark: SparkSession, data_dir: str, high: int = HIGH_WATER) -> DataFrame:
    """Longest runs of readings of a sensor at or above ``high``, with their peak.

    Readings of one episode have the same number of lower readings before them.
    """
    lower = running_count("lower", F.when(F.col("vc") < high, 1))
    counted = prefix_scan(measured(spark, data_dir), ["ts", "seq"], [lower], keys=["id"], dedup=True)
    episodes = counted.where(F.col("vc") >= high).groupBy("id", "lower").agg(
        F.min(F.struct("ts", "seq")).alias("first"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("readings"),
        F.max("vc").alias("peak"),
    )
    return episodes.select(
        "id", F.col("first.seq").alias("start_seq"), F.col("first.ts").alias("start_ts"), "end_ts", "readings", "peak"
    )


def merged_history(typed: DataFrame, lines: DataFrame, csv: DataFrame) -> DataFrame:
    """``id, ts, vc, source``: one level per sensor and second.

    The latest arrival of ``typed`` and ``lines`` (by their shared ``seq``)
    wins; ``csv`` fills what neither has, its latest line first.
    """

    def ranked(df: DataFrame, source: str, live: int, position: str) -> DataFrame:
        rank = F.struct(F.lit(live).alias("live"), F.col(position).alias("position"))
        return df.where("ts is not null and vc is not null").select(
            "id", "ts", F.struct("vc", F.lit(source).alias("source")).alias("level"), rank.alias("rank")
        )

    rows = ranked(typed, "readings", 1, "seq").union(ranked(lines, "lines", 1, "seq")).union(ranked(csv, "csv", 0, "line_no"))
    return rows.groupBy("id", "ts").agg(F.max_by("level", "rank").alias("level")).select("id", "ts", "level.*")


def rejected_lines(lines: DataFrame, csv: DataFrame) -> DataFrame:
    """``source, position, reason, line`` of the raw lines that do not parse."""

    def rejected(df: DataFrame, source: str, position: str) -> DataFrame:
        return quarantine(df, position, "line").select(
            F.lit(source).alias("source"), F.col(position).alias("position"), "reason", "line"
        )

    return rejected(lines, "lines", "seq").union(rejected(csv, "csv", "line_no"))


def sensor_history_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The level history of all sensors, written as a table with the rejected lines beside it.

    Every build writes complete tables ``rejected`` and ``history`` into a
    new folder under ``out``, see ``sinks.builds``.
    """
    base = out or work_dir(spark, "sensor-history")
    lines, csv = parsed_lines(spark, data_dir), parsed_csv(spark, data_dir)
    valid = F.col("status") == VALID
    history = merged_history(readings(spark, data_dir), lines.where(valid), csv.where(valid))
    write_build(base, {"rejected": rejected_lines(lines, csv), "history": history})
    return spark.read.schema(history.schema).parquet(f"{latest_build(spark, base, 'history')}/history")


# ---------------------------------------------------------------- sites, common steps and silence


def with_site(measured_levels: DataFrame, placements: DataFrame) -> DataFrame:
    """Readings with the ``site`` where their sensor stood at the time; others are left out."""
    stands = F.struct(F.col("from_ts").alias("since"), "seq", "site")
    rows = measured_levels.select("id", "ts", F.lit(1).alias("is_reading"), "seq", "vc", F.lit(None).cast("struct<since:long,seq:long,site:string>").alias("placed"))
    moves = placements.select("id", F.col("from_ts").alias("ts"), F.lit(0).alias("is_reading"), "seq", F.lit(None).cast("int").alias("vc"), stands.alias("placed"))
    placed = prefix_scan(
        rows.union(moves), ["ts", "is_reading", "seq"], [running_max("stands", "placed")], keys=["id"], dedup=True
    )
    return placed.where("is_reading = 1 and stands.site is not null").select("id", "ts", "seq", "vc", "stands.site")


def site_level_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water level of each measuring site and event-time hour; every sensor weighs the same in the mean."""
    sited = with_site(measured(spark, data_dir), read_table(spark, data_dir, "sensor_placements"))
    hourly = sited.withColumn("hour_start", floor_start(F.col("ts"), 3600)).where("hour_start is not null")
    per_sensor = hourly.groupBy("site", "hour_start", "id").agg(
        F.count("*").alias("readings"), F.min("vc").alias("low"), F.max("vc").alias("high"), F.avg("vc").alias("mean")
    )
    return per_sensor.groupBy("site", "hour_start").agg(
        F.count("*").alias("sensors"),
        F.sum("readings").alias("readings"),
        F.min("low").alias("min_level"),
        F.max("high").alias("max_level"),
        F.avg("mean").alias("avg_level"),
    )


def in_calendar(ts_s: Column) -> Column:
    """Whether a time in seconds lies in the years 1 to 9999."""
    return ts_s.between(MIN_RENDERABLE_MS // 1000, MAX_RENDERABLE_MS // 1000)


def sensor_level_grid(spark: SparkSession, data_dir: str, step_s: int = 300, longest_s: int = 3600) -> DataFrame:
    """Every sensor's level at common steps: that of its last reading, if it is younger than ``longest_s``.

    The scan runs from the latest reading back, so each reading sees when
    the next one takes over.
    """
    kept = measured(spark, data_dir).where(in_calendar(F.col("ts"))).select(
        "id", "ts", "vc", F.bitwise_not("ts").alias("back"), F.bitwise_not("seq").alias("back_seq")
    )
    later = prefix_scan(kept, ["back", "back_seq"], [running_max("next", "back")], keys=["id"], inclusive=False, dedup=True)
    first = F.col("ts") + F.pmod(-F.col("ts"), F.lit(step_s).cast("long"))
    last = F.least(F.bitwise_not("next") - 1, F.col("ts") + longest_s - 1)
    steps = F.when(first <= last, F.sequence(first, last, F.lit(step_s).cast("long")))
    return later.select("id", "ts", "vc", F.explode(steps).alias("step_ts")).select(
        "id", "step_ts", "vc", (F.col("step_ts") - F.col("ts")).alias("age_s")
    )


def sensor_silence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's usual and longest pause between readings, and how long it has been silent.

    Missing levels and faults count, since they show that a sensor sends.
    """
    kept = readings(spark, data_dir).select("id", "ts").where(in_calendar(F.col("ts")))
    timed = prefix_scan(kept, "ts", [running_max("before", "ts")], keys=["id"], inclusive=False, dedup=True)
    pauses = timed.withColumn("pause", F.col("ts") - F.col("before"))
    longest = F.max(F.when(F.col("pause").isNotNull(), F.struct("pause", (-F.col("before")).alias("earlier"))))
    newest = kept.agg(F.max("ts")).scalar()
    return (
        pauses.groupBy("id")
        .agg(
            F.max("ts").alias("last_ts"),
            F.expr("percentile_disc(0.5) within group (order by pause)").cast("long").alias("usual_pause_s"),
            longest.alias("longest"),
        )
        .select(
            "id", "last_ts", (newest - F.col("last_ts")).alias("silent_s"), "usual_pause_s",
            F.col("longest.pause").alias("longest_pause_s"), (-F.col("longest.earlier")).alias("pause_start"),
        )
    )
