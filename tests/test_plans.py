"""Plan shapes: native jobs stay in the JVM, and no window over fact rows runs in one task."""

import re

import pytest
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.plans import clicks, messages, sensors, text

NATIVE = [
    clicks.click_visit_running_count,
    clicks.click_running_leader,
    clicks.click_pv_uv_window,
    clicks.click_url_sliding_ranking,
    clicks.url_tumbling_event_count,
    clicks.url_sliding_event_count,
    clicks.click_window_join,
    clicks.click_interval_join,
    clicks.click_cart_conversion_by_url,
    clicks.watermark_monotonic,
    clicks.hourly_top_users,
    clicks.url_top_users_final,
    clicks.window_uv_approx,
    clicks.click_lag_report,
    messages.rule_broadcast_routing,
    messages.ingest_click_lines,
    messages.click_payloads,
    sensors.sensor_window_lateness,
    sensors.sensor_union_watermark,
    sensors.retract_changelog,
    sensors.running_keyed_sum,
    sensors.window_allowed_lateness,
    sensors.late_rows_hourly_report,
    sensors.sensor_fault_report,
    text.batch_word_count,
    text.stream_word_running_count,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=lambda f: f.__name__)
def test_native_jobs_have_no_python_stage(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", NATIVE, ids=lambda f: f.__name__)
def test_windows_over_fact_rows_are_partitioned(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        # An empty partition list is only allowed for the per-bucket carry
        # table, whose rows are bucket totals, not fact rows.
        if not spec.strip():
            assert "__scan_bucket" in plan
    for line in plan.splitlines():
        if re.search(r"Window \[.*\], \[\], \[", line):
            assert "__scan_bucket" in line


ONE_SHUFFLE = [
    clicks.url_tumbling_event_count,
    clicks.url_sliding_event_count,
    clicks.late_click_side_output,
    sensors.window_tumbling_event,
    sensors.late_side_output,
    sensors.sensor_union_watermark,
    sensors.sensor_csv_sum_changelog,
    messages.rule_broadcast_routing,
    text.stream_word_running_count,
]


@pytest.mark.parametrize("job", ONE_SHUFFLE, ids=lambda f: f.__name__)
def test_fact_rows_are_dealt_to_buckets_once(spark, sf0001, job):
    assert _plan(job(spark, sf0001)).count("REPARTITION_BY_COL") == 1


BOUNDED_TASKS = [
    clicks.click_visit_running_count,
    clicks.watermark_monotonic,
]


@pytest.mark.parametrize("job", BOUNDED_TASKS, ids=lambda f: f.__name__)
def test_more_clicks_make_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100, raising=False)
    name = F.when(F.col("id") % 10 == 0, "busy").otherwise(F.concat(F.lit("user"), F.col("id") % 499))
    made = spark.range(10_000).select(
        F.col("id").alias("seq"), name.alias("name"), F.lit("/").alias("url"), F.col("id").alias("ts_ms"),
        F.timestamp_millis("id").alias("arrival_ts"),
    )
    made.write.parquet(str(tmp_path / "click_events.parquet"))
    tasks = job(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert tasks[0] == 10_000
    assert tasks[1] <= 500


def test_clicks_numbered_with_wide_gaps_make_no_larger_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    # Made up: five runs of clicks, each numbered from far above the one before.
    made = spark.range(10_000).select(
        (F.col("id") + F.floor(F.col("id") / 2000) * 10**12).alias("seq"), F.lit("user").alias("name"),
        F.lit("/").alias("url"), F.col("id").alias("ts_ms"), F.timestamp_millis("id").alias("arrival_ts"),
    )
    made.write.parquet(str(tmp_path / "click_events.parquet"))
    seen = clicks.watermark_monotonic(spark, str(tmp_path))
    tasks = seen.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert tasks[0] == 10_000
    assert tasks[1] <= 500
    assert seen.where("ts_ms > 0 and watermark_ms = ts_ms - 2").count() == 9_999


def test_running_top_users_leave_python_as_arrow_columns(spark, sf0001):
    assert "MapInArrow" in _plan(clicks.url_running_top_users(spark, sf0001))


def test_running_top_users_move_their_clicks_by_page_alone(spark, sf0001):
    moves = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", _plan(clicks.url_running_top_users(spark, sf0001)))
    by = {re.sub(r"#\d+L?", "", columns) for columns in moves}
    assert by == {"url, __scan_bucket", "url, name", "url"}
