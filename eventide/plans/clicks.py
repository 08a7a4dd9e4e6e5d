"""Jobs over the typed click stream (``click_events``) and shop actions (``cart_actions``).

Every job takes ``(spark, data_dir)`` and returns a DataFrame; redelivered
copies (same ``seq``) always count once. Where a job depends on arrival
order it uses ``seq`` only, never file order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.formatting import utc_floor
from eventide.operators.dedup import distinct_by
from eventide.operators.eventtime import floor_start, lateness_route, watermark, with_max_before
from eventide.operators.joins import interval_join, window_join
from eventide.operators.ranking import rank_within, top_k_within
from eventide.operators.running_topk import running_top_k, top_k_final
from eventide.operators.scan import (
    DEFAULT_ROWS_PER_BUCKET,
    add_bucket,
    bucket_width,
    default_min_buckets,
    prefix_scan,
    running_count,
    running_max,
)
from eventide.operators.windows import sliding
from eventide.sources.tables import read_table

# The user left out of the running visit counts unless told otherwise.
DEFAULT_EXCLUDED_USER = "sisi"


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed click table."""
    return read_table(spark, data_dir, "click_events")


def carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed shop-action table."""
    return read_table(spark, data_dir, "cart_actions")


# ---------------------------------------------------------------- running counts


def visit_running_count(
    df: DataFrame,
    exclude_name: str | None = DEFAULT_EXCLUDED_USER,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    width: Sequence[float] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """``seq, name, visits``: each user's running click count in arrival order."""
    kept = df.select("seq", "name").where(F.col("name").isNotNull())
    if exclude_name is not None:
        kept = kept.where(F.col("name") != F.lit(exclude_name))
    return prefix_scan(
        kept, "seq", [running_count("visits")], keys=["name"], dedup=True, rows_per_bucket=rows_per_bucket, width=width, rows=rows
    ).select("seq", "name", F.col("visits").cast("bigint"))


def click_visit_running_count(spark: SparkSession, data_dir: str, exclude_name: str | None = DEFAULT_EXCLUDED_USER) -> DataFrame:
    """After each click, the user's running visit count, one user excluded."""
    return visit_running_count(clicks(spark, data_dir), exclude_name)


def running_leader(
    counts: DataFrame,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    width: Sequence[float] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """``seq, leader, visits``: after each record, the record with most visits so far
    (the latest one on ties), over all users."""
    best = prefix_scan(
        counts,
        "seq",
        [running_max("__best", F.struct("visits", "seq", "name"))],
        rows_per_bucket=rows_per_bucket,
        width=width,
        costly_input=True,
        rows=rows,
    )
    return best.select("seq", F.col("__best.name").alias("leader"), F.col("__best.visits").alias("visits"))


def click_running_leader(spark: SparkSession, data_dir: str, exclude_name: str | None = DEFAULT_EXCLUDED_USER) -> DataFrame:
    """After each click, the most active user so far; the latest row wins ties."""
    raw = clicks(spark, data_dir)
    # One bucket width and number of rows, from the raw clicks, for both chained scans.
    width, rows = bucket_width(raw, "seq", DEFAULT_ROWS_PER_BUCKET, default_min_buckets(raw)), raw.count()
    return running_leader(visit_running_count(raw, exclude_name, width=width, rows=rows), width=width, rows=rows)


def url_running_top_users(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """After each click, the ``k`` users with most visits so far to that click's URL."""
    kept = clicks(spark, data_dir).select("seq", "url", "name").where(
        F.col("url").isNotNull() & F.col("name").isNotNull()
    )
    width = bucket_width(kept, "seq", DEFAULT_ROWS_PER_BUCKET, default_min_buckets(kept))
    # Users of one URL stay together, since their counts are ranked next.
    count_visits = partial(
        prefix_scan, add_bucket(kept, "seq", width), "seq", [running_count("visits")], keys=["url", "name"], dedup=True, width=width, rows=kept.count(), together=["url"]
    )
    return running_top_k(
        count_visits(keep_bucket=True), "url", "name", "visits", "seq", k=k, width=width, highest=count_visits(bucket_ends=True)
    ).select("seq", "url", "rank", "name", "visits")


def url_top_users_final(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each URL, the ``k`` users with most visits over the whole input."""
    kept = distinct_by(
        clicks(spark, data_dir).select("seq", "url", "name").where(F.col("url").isNotNull() & F.col("name").isNotNull())
    )
    return top_k_final(kept, ["url"], "name", k).select("url", "rank", "name", F.col("visits").cast("bigint"))


def hourly_top_users(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most active users in each event-time hour."""
    kept = clicks(spark, data_dir).select("seq", "name", "ts_ms").where(
        F.col("name").isNotNull() & F.col("ts_ms").isNotNull()
    )
    hourly = kept.withColumn("hour_start_ms", floor_start(F.col("ts_ms"), 3_600_000))
    counts = distinct_by(hourly.where(F.col("hour_start_ms").isNotNull())).groupBy("hour_start_ms", "name").agg(
        F.count(F.lit(1)).alias("visits")
    )
    return top_k_within(counts, ["hour_start_ms"], [F.col("visits").desc(), F.col("name")], k).select(
        "hour_start_ms", "rank", "name", "visits"
    )


# ---------------------------------------------------------------- arrival-time windows


def _views_per_user(pv: str, uv: str):
    return F.when(F.col(uv) > 0, F.col(pv) / F.col(uv))


def click_pv_uv_window(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Page views, exact distinct users and their ratio per arrival-time window."""
    df = clicks(spark, data_dir).select("seq", "name", F.window("arrival_ts", size).alias("w"))
    # One row per (window, user) first: copies collapse by seq inside it and
    # the second aggregate only moves one small row per user and window.
    per_user = df.groupBy("w", "name").agg(F.count_distinct("seq").alias("views"))
    out = per_user.groupBy("w").agg(F.sum("views").cast("bigint").alias("pv"), F.count("name").alias("uv"))
    return out.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "pv",
        "uv",
        _views_per_user("pv", "uv").alias("views_per_user"),
    )


def _sliding_url_views(spark: SparkSession, data_dir: str, size: str, slide: str) -> DataFrame:
    df = clicks(spark, data_dir).select("seq", "url", "arrival_ts").where(F.col("url").isNotNull())
    windows = df.select("seq", "url", F.window("arrival_ts", size, slide).alias("w"))
    return windows.groupBy("w", "url").agg(F.count_distinct("seq").alias("views"))


def click_url_sliding_ranking(spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Views per URL in sliding arrival-time windows, ranked within each window."""
    views = _sliding_url_views(spark, data_dir, size, slide)
    ranked = rank_within(views, ["w"], [F.col("views").desc(), F.col("url")])
    return ranked.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "url", "views", "rank"
    )


def window_top_urls(spark: SparkSession, data_dir: str, k: int = 2, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """The ``k`` most viewed URLs per sliding arrival-time window."""
    views = _sliding_url_views(spark, data_dir, size, slide)
    top = top_k_within(views, ["w"], [F.col("views").desc(), F.col("url")], k)
    return top.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rank", "url", "views"
    )


# ---------------------------------------------------------------- event-time windows


def _clicks_with_watermark(spark: SparkSession, data_dir: str, need_url: bool) -> DataFrame:
    df = clicks(spark, data_dir).select("seq", "name", "url", "ts_ms").where(F.col("ts_ms").isNotNull())
    if need_url:
        df = df.where(F.col("url").isNotNull())
    return with_max_before(df, "ts_ms", dedup=True)


def watermark_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-delay watermark each click sees: greatest earlier event time minus 1 ms."""
    df = _clicks_with_watermark(spark, data_dir, need_url=False)
    return df.select("seq", "ts_ms", watermark(F.col("max_before"), 0).alias("watermark_ms"))


def click_pv_uv_event_time(spark: SparkSession, data_dir: str, size_ms: int = 5000, delay_ms: int = 2000) -> DataFrame:
    """Page views and exact distinct users per event-time window; late clicks dropped."""
    df = _clicks_with_watermark(spark, data_dir, need_url=False)
    ws = floor_start(F.col("ts_ms"), size_ms)
    counted = df.withColumn("window_start_ms", ws).where(
        lateness_route(F.col("max_before"), ws + F.lit(size_ms), delay_ms) == "ontime"
    )
    per_user = counted.groupBy("window_start_ms", "name").agg(F.count(F.lit(1)).alias("views"))
    out = per_user.groupBy("window_start_ms").agg(F.sum("views").cast("bigint").alias("pv"), F.count("name").alias("uv"))
    return out.select(
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        "pv",
        "uv",
        _views_per_user("pv", "uv").alias("views_per_user"),
    )


def url_tumbling_event_count(spark: SparkSession, data_dir: str, size_ms: int = 5000, delay_ms: int = 0) -> DataFrame:
    """Views per URL per event-time window, counting only clicks before the window closed."""
    df = _clicks_with_watermark(spark, data_dir, need_url=True)
    ws = floor_start(F.col("ts_ms"), size_ms)
    counted = df.withColumn("window_start_ms", ws).where(
        lateness_route(F.col("max_before"), ws + F.lit(size_ms), delay_ms) == "ontime"
    )
    return counted.groupBy("url", "window_start_ms").agg(F.count(F.lit(1)).alias("views")).select(
        "url", "window_start_ms", (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"), "views"
    )


def late_click_side_output(spark: SparkSession, data_dir: str, size_ms: int = 5000, delay_ms: int = 0) -> DataFrame:
    """Clicks too late for their event-time URL window, as a separate output."""
    df = _clicks_with_watermark(spark, data_dir, need_url=True)
    ws = floor_start(F.col("ts_ms"), size_ms)
    late = df.withColumn("window_start_ms", ws).where(
        lateness_route(F.col("max_before"), ws + F.lit(size_ms), delay_ms) != "ontime"
    )
    return late.select(
        "seq", "name", "url", "ts_ms", "window_start_ms", F.try_subtract("max_before", "ts_ms").alias("lag_ms")
    )


def url_sliding_event_count(
    spark: SparkSession, data_dir: str, size_ms: int = 6000, slide_ms: int = 3000, delay_ms: int = 2000
) -> DataFrame:
    """Views per URL in sliding event-time windows; a click late for one window may count in the other."""
    df = _clicks_with_watermark(spark, data_dir, need_url=True)
    assigned = sliding(df, "ts_ms", size_ms, slide_ms)
    counted = assigned.where(lateness_route(F.col("max_before"), F.col("window_end_ms"), delay_ms) == "ontime")
    return counted.groupBy("url", "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("views"))


# ---------------------------------------------------------------- joins


def _join_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clicks and cart actions with non-null user and time; copies are dropped inside the join's shuffle."""
    left = (
        clicks(spark, data_dir)
        .select("name", F.col("seq").alias("click_seq"), F.col("ts_ms").alias("click_ts_ms"), "url")
        .where(F.col("name").isNotNull() & F.col("click_ts_ms").isNotNull())
    )
    right = (
        carts(spark, data_dir)
        .select("name", F.col("seq").alias("cart_seq"), F.col("ts_ms").alias("cart_ts_ms"), "action")
        .where(F.col("name").isNotNull() & F.col("cart_ts_ms").isNotNull())
    )
    return left, right


_DEDUP = {"left_dedup": "click_seq", "right_dedup": "cart_seq"}


def click_window_join(spark: SparkSession, data_dir: str, size_ms: int = 4000) -> DataFrame:
    """Each click paired with the same user's cart actions in the same event-time window."""
    left, right = _join_sides(spark, data_dir)
    joined = window_join(left, right, ["name"], "click_ts_ms", "cart_ts_ms", size_ms, **_DEDUP)
    return joined.select(
        "window_start_ms", "name", "click_seq", "cart_seq", "click_ts_ms", "cart_ts_ms", "url", "action"
    )


def click_interval_join(spark: SparkSession, data_dir: str, before_ms: int = 2000, after_ms: int = 2000) -> DataFrame:
    """Each click paired with the same user's cart actions within the time interval around it."""
    left, right = _join_sides(spark, data_dir)
    joined = interval_join(left, right, ["name"], "click_ts_ms", "cart_ts_ms", -before_ms, after_ms, **_DEDUP)
    return joined.select("name", "click_seq", "cart_seq", "click_ts_ms", "cart_ts_ms", "url", "action")


def click_cart_conversion_by_url(spark: SparkSession, data_dir: str, before_ms: int = 2000, after_ms: int = 2000) -> DataFrame:
    """Per URL, the share of clicks with a cart action of the same user close in time."""
    left, right = _join_sides(spark, data_dir)
    left = left.where(F.col("url").isNotNull())
    marked = interval_join(left, right, ["name"], "click_ts_ms", "cart_ts_ms", -before_ms, after_ms, how="mark", **_DEDUP)
    pages = marked.groupBy("url").agg(F.count("*").alias("clicks"), F.count_if("matched").alias("converted"))
    return pages.withColumn("rate", F.col("converted") / F.col("clicks"))


# ---------------------------------------------------------------- merges and approximations


def user_visit_totals(df: DataFrame) -> DataFrame:
    """``name, visits``: each user's number of distinct clicks."""
    kept = distinct_by(df.select("seq", "name").where(F.col("name").isNotNull()))
    return kept.groupBy("name").agg(F.count(F.lit(1)).alias("visits"))


def user_visit_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's total visits over the whole click table."""
    return user_visit_totals(clicks(spark, data_dir))


def click_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered click exactly once, whatever the redeliveries."""
    return distinct_by(clicks(spark, data_dir)).select("seq", "name", "url", "ts_ms", "arrival_ts")


def window_uv_approx(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Exact page views and a mergeable HLL estimate of distinct users per arrival hour.

    The estimate comes from an HLL sketch (``hll_sketch_agg``); sketches of
    parts of an hour merge with ``hll_union_agg`` without losing accuracy,
    which is what a streaming job needs to combine micro-batches. With
    ``lg_k = 16`` the relative standard error is about 0.4%.
    """
    df = clicks(spark, data_dir).select("seq", "name", utc_floor("arrival_ts", 3600).alias("hour_start"))
    once = df.groupBy("hour_start", "seq").agg(F.first("name").alias("name"))
    out = once.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg("name", lg_k).alias("sketch")
    )
    return out.select("hour_start", "pv", F.hll_sketch_estimate("sketch").cast("double").alias("uv_approx"))


def url_heavy_hitters_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """URLs drawing at least ``share`` of a day's views, per arrival day.

    Counts come from a partial (map-side) aggregate per (day, URL), so the
    shuffle carries one row per distinct URL per task and the counts are
    exact, well inside the allowed error.
    """
    df = clicks(spark, data_dir).select("seq", "url", utc_floor("arrival_ts", 86400).alias("day_start")).where(
        F.col("url").isNotNull()
    )
    per_url = distinct_by(df).groupBy("day_start", "url").agg(F.count(F.lit(1)).alias("views"))
    per_day = per_url.groupBy("day_start").agg(F.sum("views").alias("day_views"))
    out = per_url.join(per_day, on="day_start").where(F.col("views") >= F.lit(share) * F.col("day_views"))
    return out.select("day_start", "url", F.col("views").cast("double").alias("views_approx"))



def click_lag_report(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per arrival hour: clicks with an event time, and the median, 99th percentile and largest
    arrival lag (arrival time minus event time, in ms). Event times beyond the range of
    microseconds in a long are counted but have no lag.

    Used to choose watermark delays: a delay below the p99 lag drops more
    than 1% of the clicks as late. Percentiles are approximate
    (``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregate combines map-side); rank error is about 1/``accuracy``.
    """
    df = distinct_by(clicks(spark, data_dir).select("seq", "ts_ms", "arrival_ts")).where(F.col("ts_ms").isNotNull())
    lag = F.try_subtract(F.unix_micros("arrival_ts"), F.try_multiply("ts_ms", F.lit(1000).cast("long"))) / F.lit(1000.0)
    hourly = df.select(utc_floor("arrival_ts", 3600).alias("hour_start"), lag.alias("lag_ms"))
    out = hourly.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.percentile_approx("lag_ms", [0.5, 0.99], accuracy).alias("q"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    return out.select(
        "hour_start", "clicks", F.col("q")[0].alias("p50_lag_ms"), F.col("q")[1].alias("p99_lag_ms"), "max_lag_ms"
    )
