"""Values at the edge of their types, and rows that arrive twice or too late."""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from eventide.plans import clicks, sensors
from eventide.streaming.upsert import attempt_path, read_log, read_upsert_table
from tests.helpers import rows, write_tables


def test_csv_table_keeps_ids_as_they_are(spark):
    ids = ["wl-00000 ", " wl-1", "two\nlines", 'quo"ted']
    folder = write_tables(spark, {"sensor_readings": [(i, s, 10 + i, i) for i, s in enumerate(ids)]})
    for i, sensor in enumerate(ids):
        assert rows(sensors.sensor_filter_csv_insert(spark, folder, sensor), "id", "ts", "vc") == [(sensor, 10 + i, i)]


def test_one_extreme_time_does_not_fail_the_windows(spark):
    lines = [(1, "s 9223372036854775807 1"), (2, "s 100 5"), (3, "s 101 6")]
    folder = write_tables(spark, {"sensor_lines": lines, "sensor_readings": [(9, "s", 2**63 - 1, 1), (10, "s", 102, 1)]})
    found = sensors.sensor_window_lateness(spark, folder)
    assert rows(found, "id", "window_start_ms", "readings") == [("s", 100000, 2)]
    assert sensors.sensor_union_watermark(spark, folder).count() == 3


def test_redelivered_reading_does_not_replace_a_newer_one(spark, tmp_path):
    table = str(tmp_path / "latest")
    for epoch, seq in ((0, 100), (1, 5)):
        spark.createDataFrame([("s", seq)], "id string, seq long").write.parquet(attempt_path(table, epoch))
    assert rows(read_upsert_table(spark, table, ["id"], order=[F.col("seq")]), "id", "seq") == [("s", 100)]


def test_first_attempt_of_a_batch_counts_and_rows_stay_in_place(spark, tmp_path):
    table = str(tmp_path / "log")
    for value in (1, 2):
        spark.createDataFrame([(value,)], "v long").write.parquet(attempt_path(table, 0))
    found = read_log(spark, table)
    assert rows(found, "v") == [(1,)]
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()


def test_sensor_filter_reaches_the_scan(spark, sf0001):
    plan = sensors.sensor_rows_for_id(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(id," in plan


FIRST, LAST = -(2**63), 2**63 - 1
ARRIVED = datetime.datetime(2026, 3, 1)


def ends_of_time(spark):
    """Ordinary clicks and actions, then some at both ends of what a long holds."""
    clicks = [(1, "a", "/", 10_000), (2, "b", "/x", 11_000), (3, "a", "/", FIRST), (4, "b", "/x", LAST), (5, "a", "/", 12_000)]
    actions = [(1, "a", "cart", 10_500), (2, "a", "cart", FIRST + 1500), (3, "b", "pay", LAST - 1500), (4, "b", "cart", LAST)]
    return write_tables(spark, {"click_events": [(*c, ARRIVED) for c in clicks], "cart_actions": actions})
