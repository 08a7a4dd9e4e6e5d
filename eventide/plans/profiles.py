"""Tables of the shop that are built from clicks and cart actions: one row per user, and one per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.formatting import renderable_ms
from eventide.operators.dedup import distinct_by
from eventide.plans.clicks import carts, clicks
from eventide.plans.journeys import VISIT_GAP_MS, same_visit, with_click_before
from eventide.session import work_dir
from eventide.sinks.builds import built_table


def marked_clicks(df: DataFrame) -> DataFrame:
    """``name, url, ts_ms`` of each click, and whether a visit ``begins`` with it."""
    return with_click_before(df).select("name", "url", "ts_ms", (~same_visit(VISIT_GAP_MS)).alias("begins"))


def known_actions(df: DataFrame) -> DataFrame:
    """Each cart action with a user and a time, once."""
    return distinct_by(df.select("seq", "name", "action", "ts_ms")).where("name is not null and ts_ms is not null")


def no_nulls(*names: str) -> list[Column]:
    return [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in names]


def user_profiles(click_rows: DataFrame, cart_rows: DataFrame) -> DataFrame:
    """One row per user of either table: when active, how often, favourite page, orders and payments."""
    per_page = marked_clicks(click_rows).groupBy("name", "url").agg(
        F.count("*").alias("n"), F.count_if("begins").alias("visits"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )
    favourite = F.min(F.when(F.col("url").isNotNull(), F.struct((-F.col("n")).alias("rank"), "url")))
    browsing = per_page.groupBy("name").agg(
        F.min("first_ms").alias("first_click"), F.max("last_ms").alias("last_click"),
        F.sum("n").alias("clicks"), F.sum("visits").alias("visits"), favourite.alias("favourite"),
    )
    buying = known_actions(cart_rows).groupBy("name").agg(
        F.min("ts_ms").alias("first_cart"), F.max("ts_ms").alias("last_cart"),
        F.count_if(F.col("action") == "order").alias("orders"), F.count_if(F.col("action") == "pay").alias("payments"),
        F.max_by("action", F.struct("ts_ms", "seq")).alias("last_action"),
    )
    return browsing.join(buying, "name", "full").select(
        "name", F.least("first_click", "first_cart").alias("first_ms"), F.greatest("last_click", "last_cart").alias("last_ms"),
        *no_nulls("clicks", "visits"), F.col("favourite.url").alias("top_url"), *no_nulls("orders", "payments"), "last_action",
    )


def daily_figures(click_rows: DataFrame, cart_rows: DataFrame) -> DataFrame:
    """One row per UTC day of event time: traffic, new visitors, orders and payments."""
    day = F.date_from_unix_date(F.expr("int((ts_ms - pmod(ts_ms, 86400000L)) div 86400000L)"))
    in_calendar = renderable_ms(F.col("ts_ms"))
    per_user = (
        marked_clicks(click_rows.where(in_calendar))
        .groupBy("name", day.alias("day"))
        .agg(F.count("*").alias("clicks"), F.count_if("begins").alias("visits"))
    )
    # A user has one row a day here, so following one user's days needs little memory.
    since = per_user.selectExpr("*", "min(day) over (partition by name) as first_day")
    traffic = since.groupBy("day").agg(
        F.sum("clicks").alias("clicks"), F.count("*").alias("visitors"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_visitors"), F.sum("visits").alias("visits"),
    )
    buying = (
        known_actions(cart_rows.where(in_calendar))
        .groupBy("name", day.alias("day"))
        .agg(F.count_if(F.col("action") == "order").alias("orders"), F.count_if(F.col("action") == "pay").alias("payments"))
        .groupBy("day")
        .agg(F.sum("orders").alias("orders"), F.sum("payments").alias("payments"), F.count_if(F.col("payments") > 0).alias("buyers"))
    )
    return traffic.join(buying, "day", "full").select(
        "day", *no_nulls("clicks", "visitors", "new_visitors", "visits", "orders", "payments", "buyers")
    )


def user_profile_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The profiles of all users, written as a table. Every build replaces the one before."""
    profiles = user_profiles(clicks(spark, data_dir), carts(spark, data_dir))
    return built_table(profiles, out or work_dir(spark, "user-profiles"), "profiles")


def shop_daily_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The figures of all days, written as a table. Every build replaces the one before, so late rows correct their days."""
    figures = daily_figures(clicks(spark, data_dir), carts(spark, data_dir))
    return built_table(figures, out or work_dir(spark, "shop-daily"), "figures")
