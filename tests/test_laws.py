"""Laws the jobs must satisfy on the real tables, whatever the partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.records import parse_click_messages, parse_sensor_lines, quarantine
from eventide.operators.scan import prefix_scan, running_sum
from eventide.plans import clicks, messages, sensors
from eventide.sources.tables import read_table


def _kept_readings(spark, data_dir):
    return read_table(spark, data_dir, "sensor_readings").where("ts is not null").select("seq").distinct().count()


def test_counted_plus_side_rows_are_the_input(spark, sf001):
    counted = sensors.window_allowed_lateness(spark, sf001).agg(F.sum("readings")).first()[0]
    side = sensors.late_side_output(spark, sf001).count()
    assert counted + side == _kept_readings(spark, sf001)


def test_tumbling_counts_plus_late_clicks_are_the_kept_clicks(spark, sf001):
    counted = clicks.url_tumbling_event_count(spark, sf001).agg(F.sum("views")).first()[0]
    late = clicks.late_click_side_output(spark, sf001).count()
    kept = (
        read_table(spark, sf001, "click_events")
        .where("ts_ms is not null and url is not null")
        .select("seq")
        .distinct()
        .count()
    )
    assert counted + late == kept


def test_valid_plus_quarantined_is_everything(spark, sf001):
    msgs = read_table(spark, sf001, "click_messages")
    parsed = parse_click_messages(msgs)
    assert messages.ingest_click_lines(spark, sf001).count() + quarantine(parsed, "seq", "value").count() == msgs.count()
    lines = read_table(spark, sf001, "sensor_lines")
    parsed_lines = parse_sensor_lines(lines)
    valid = sensors.ingest_sensor_lines(spark, sf001).count()
    assert valid + quarantine(parsed_lines, "seq", "line").count() == lines.count()


def _never_decreases(df, col):
    w = Window.orderBy("seq")
    bad = df.withColumn("__prev", F.lag(col).over(w)).where(F.col(col) < F.col("__prev"))
    return bad.count() == 0


def test_watermarks_and_leader_never_decrease(spark, sf001):
    assert _never_decreases(clicks.watermark_monotonic(spark, sf001), "watermark_ms")
    assert _never_decreases(sensors.watermark_bounded(spark, sf001), "watermark_ms")
    assert _never_decreases(sensors.sensor_union_watermark(spark, sf001), "watermark_ms")
    leader = clicks.click_running_leader(spark, sf001)
    assert _never_decreases(leader, "visits")
    top = clicks.user_visit_totals_merge(spark, sf001).agg(F.max("visits")).first()[0]
    assert leader.orderBy(F.col("seq").desc()).first()["visits"] == top


def test_running_sums_do_not_depend_on_bucketing(spark, sf001):
    kept = read_table(spark, sf001, "sensor_readings").select("seq", "id", "vc").where("vc is not null")
    fine = prefix_scan(kept.repartition(13), "seq", [running_sum("s", "vc")], keys=["id"], dedup=True,
                       rows_per_bucket=97, min_buckets=3)
    coarse = prefix_scan(kept, "seq", [running_sum("s", "vc")], keys=["id"], dedup=True)
    assert sorted(tuple(r) for r in fine.select("seq", "s").collect()) == sorted(
        tuple(r) for r in coarse.select("seq", "s").collect()
    )
