"""Clicks joined with shop actions as both arrive.

Both inputs carry a watermark, so Spark releases the rows that no row
still to come can match. Rows that arrive within ``latest_arrival`` of the
newest event of their input are all joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATEST_ARRIVAL = "20 minutes"
PAIR = ["name", "click_seq", "cart_seq", "click_ts_ms", "cart_ts_ms", "url", "action"]


def _timed(stream: DataFrame, side: str, detail: str, latest_arrival: str) -> DataFrame:
    """Each row once, with its columns named for its side of the join."""
    return (
        stream.where(F.col("name").isNotNull() & F.col("ts_ms").isNotNull())
        .withColumn("event_time", F.timestamp_millis("ts_ms"))
        .withWatermark("event_time", latest_arrival)
        .dropDuplicatesWithinWatermark(["seq"])
        .select(
            F.col("name").alias(f"{side}_name"), F.col("seq").alias(f"{side}_seq"), F.col("ts_ms").alias(f"{side}_ts_ms"),
            detail, F.col("event_time").alias(f"{side}_time"),
        )
    )


def _joined(clicks: DataFrame, carts: DataFrame, near: Column) -> DataFrame:
    return clicks.join(carts, (F.col("click_name") == F.col("cart_name")) & near).withColumn("name", F.col("click_name"))


def interval_join_stream(
    clicks: DataFrame, carts: DataFrame, within: str = "2 seconds", latest_arrival: str = LATEST_ARRIVAL
) -> DataFrame:
    """Pairs of a click and an action of the same user at most ``within`` apart."""
    reach = F.expr(f"interval {within}")
    near = F.col("cart_time").between(F.col("click_time") - reach, F.col("click_time") + reach)
    both = _timed(clicks, "click", "url", latest_arrival), _timed(carts, "cart", "action", latest_arrival)
    return _joined(*both, near).select(PAIR)


def window_join_stream(
    clicks: DataFrame, carts: DataFrame, size: str = "4 seconds", latest_arrival: str = LATEST_ARRIVAL
) -> DataFrame:
    """Pairs of a click and an action of the same user in the same window, with the window's start."""
    left = _timed(clicks, "click", "url", latest_arrival).withColumn("click_window", F.window("click_time", size))
    right = _timed(carts, "cart", "action", latest_arrival).withColumn("cart_window", F.window("cart_time", size))
    pairs = _joined(left, right, F.col("click_window") == F.col("cart_window"))
    return pairs.select(F.unix_millis("click_window.start").alias("window_start_ms"), *PAIR)
