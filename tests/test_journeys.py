"""Visits, orders and water levels on small tables with results worked out by hand."""

import datetime

from eventide.plans import  levels
from eventide.sinks.builds import latest_build
from eventide.sources.tables import read_table
from tests.helpers import rows, write_tables

MINUTE = 60_000


def clicks_at(*moments, name="u"):
    """Click rows from (minute, url), arriving in the order given."""
    day = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    return [(i, name, url, minute * MINUTE, day) for i, (minute, url) in enumerate(moments, 1)]


def test_hourly_levels_and_high_water(spark):
    given = [(10, 5), (30, 9), (20, 1), (40, -1), (50, None)]
    data = write_tables(spark, {"sensor_readings": [(i, "s", ts, vc) for i, (ts, vc) in enumerate(given)]})
    assert rows(levels.sensor_level_hourly(spark, data), "hour_start", "readings", "min_level", "max_level", "avg_level", "last_level") == [
        (0, 3, 1, 9, 5.0, 9)]
    data = write_tables(spark, {"sensor_readings": [(i, "s", i, vc) for i, vc in enumerate([29, 30, -1, 45, 10, 31])]})
    assert rows(levels.high_water_episodes(spark, data), "start_seq", "start_ts", "end_ts", "readings", "peak") == [
        (1, 1, 3, 2, 45), (5, 5, 5, 1, 31)]


def test_the_latest_live_level_wins_and_rejects_are_kept(spark, tmp_path):
    data = write_tables(spark, {
        "sensor_readings": [(4, "s", 1, 5)],
        "sensor_lines": [(9, "s 1 6"), (10, "s 1 high")],
        "sensor_csv": [(900, "s,1,7"), (901, "s,2,8")],
    })
    out = str(tmp_path / "built")
    broken_off = tmp_path / "built" / "build-99999999999999999999-later" / "history"
    broken_off.mkdir(parents=True)
    for _ in range(2):  # building again changes nothing
        assert rows(levels.sensor_history_build(spark, data, out), "id", "ts", "vc", "source") == [("s", 1, 6, "lines"), ("s", 2, 8, "csv")]
    assert rows(spark.read.parquet(f"{latest_build(spark, out, 'history')}/rejected"), "source", "position", "line") == [("lines", 10, "s 1 high")]
