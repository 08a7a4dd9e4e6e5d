"""Stream forms agree with batch forms over several micro-batches and a restart."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators.alerts import jump_alerts
from eventide.operators.changelog import sum_changelog
from eventide.plans import clicks as click_jobs
from eventide.plans import text as text_jobs
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import jobs, stateful
from eventide.streaming.upsert import read_upsert_table, run_bounded


def _split_by_seq(spark, data_dir, name, parts, out):
    """Write a table as ``parts`` files in seq order so a file stream replays it in order."""
    df = read_table(spark, data_dir, name)
    bounds = df.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        df.where(cond).coalesce(1).write.parquet(os.path.join(out, f"part{i:03d}"))
    return out


def _stream_of(spark, folder, name):
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


def _collect_memory(df, name, output_mode="append"):
    q = df.writeStream.format("memory").queryName(name).outputMode(output_mode).start()
    q.processAllAvailable()
    q.stop()
    return q


def test_jump_alert_stream_matches_batch(spark, small):
    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "sensor_readings", 4, os.path.join(tmp, "in"))
    stream = _stream_of(spark, folder, "sensor_readings").dropDuplicates(["seq"])
    _collect_memory(stateful.jump_alerts_stream(stream), "alerts_out")
    got = sorted(tuple(r) for r in spark.table("alerts_out").collect())
    batch = jump_alerts(read_table(spark, small, "sensor_readings").dropDuplicates(["seq"]))
    assert got == sorted(tuple(r) for r in batch.collect())


def test_changelog_stream_matches_batch(spark, small):
    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "sensor_readings", 3, os.path.join(tmp, "in"))
    stream = _stream_of(spark, folder, "sensor_readings").dropDuplicates(["seq"]).where(F.col("vc").isNotNull())
    _collect_memory(stateful.sum_changelog_stream(stream), "changelog_out")
    got = sorted(tuple(r) for r in spark.table("changelog_out").collect())
    kept = read_table(spark, small, "sensor_readings").where(F.col("vc").isNotNull())
    batch = sum_changelog(kept.select("seq", "id", "vc"), ["id"], "seq", "vc", dedup=True)
    assert got == sorted(tuple(r) for r in batch.collect())


def test_running_count_stream_matches_batch(spark, small):
    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "click_events", 3, os.path.join(tmp, "in"))
    stream = _stream_of(spark, folder, "click_events").dropDuplicates(["seq"]).where(F.col("name").isNotNull())
    _collect_memory(stateful.running_count_stream(stream), "counts_out")
    got = sorted(tuple(r) for r in spark.table("counts_out").collect())
    batch = click_jobs.visit_running_count(read_table(spark, small, "click_events"), exclude_name=None)
    assert got == sorted(tuple(r) for r in batch.collect())


def test_word_count_stream_survives_restart(spark, small):
    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "text_lines", 3, os.path.join(tmp, "in"))
    table, ckpt = os.path.join(tmp, "table"), os.path.join(tmp, "ckpt")
    first = os.path.join(tmp, "first")
    os.makedirs(first)
    # First run sees two of the three files; the restart picks up the third.
    for part in ("part000", "part001"):
        os.symlink(os.path.join(folder, part), os.path.join(first, part))
    run_bounded(jobs.start_word_counts(_stream_of(spark, first, "text_lines"), table, ckpt))
    os.symlink(os.path.join(folder, "part002"), os.path.join(first, "part002"))
    run_bounded(jobs.start_word_counts(_stream_of(spark, first, "text_lines"), table, ckpt))
    got = sorted(tuple(r) for r in read_upsert_table(spark, table, ["word"]).select("word", "count").collect())
    expect = sorted(tuple(r) for r in text_jobs.batch_word_count(spark, small).collect())
    assert got == expect


def test_user_totals_and_dedup_streams(spark, small):
    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "click_events", 3, os.path.join(tmp, "in"))
    table = os.path.join(tmp, "totals")
    run_bounded(jobs.start_user_totals(_stream_of(spark, folder, "click_events"), table, os.path.join(tmp, "c1")))
    got = sorted(tuple(r) for r in read_upsert_table(spark, table, ["name"]).select("name", "visits").collect())
    expect = sorted(tuple(r) for r in click_jobs.user_visit_totals(read_table(spark, small, "click_events")).collect())
    assert got == expect

    out = os.path.join(tmp, "distinct")
    run_bounded(jobs.start_distinct_clicks(_stream_of(spark, folder, "click_events"), out, os.path.join(tmp, "c2")))
    stored = spark.read.schema(SCHEMAS["click_events"]).parquet(out)
    assert stored.count() == read_table(spark, small, "click_events").select("seq").distinct().count()


def test_pv_uv_arrival_stream_matches_batch(spark, small):
    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "click_events", 3, os.path.join(tmp, "in"))
    # A click far in the future closes every real window at end of input; it is made up for the test.
    closer = spark.createDataFrame(
        [(10**12, "closer", "/", 0, datetime.datetime(2100, 1, 1))], SCHEMAS["click_events"]
    )
    closer.coalesce(1).write.parquet(os.path.join(folder, "part999"))
    _collect_memory(jobs.pv_uv_arrival_stream(_stream_of(spark, folder, "click_events")), "pv_uv_out")
    got = sorted(tuple(r) for r in spark.table("pv_uv_out").where("year(window_start) < 2100").collect())
    expect = sorted(tuple(r) for r in click_jobs.click_pv_uv_window(spark, small).collect())
    assert got == expect


def test_changelog_merge_stream_holds_totals(spark, small):
    from eventide.plans import sensors

    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "sensor_readings", 3, os.path.join(tmp, "in"))
    table = os.path.join(tmp, "totals")
    run_bounded(jobs.start_changelog_merge(_stream_of(spark, folder, "sensor_readings"), table, os.path.join(tmp, "ckpt")))
    got = sorted(tuple(r) for r in read_upsert_table(spark, table, ["id"]).select("id", "vc_sum").collect())
    expect = sorted(tuple(r) for r in sensors.sensor_sum_changelog_merge(spark, small).collect())
    assert got == expect


def test_retried_batch_is_read_once(spark):
    from eventide.streaming.upsert import upsert_batch_writer

    table = os.path.join(tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp"), "t")
    write = upsert_batch_writer(table)
    first = spark.createDataFrame([("a", 1), ("b", 1)], "name string, visits long")
    write(first, 0)
    write(first, 0)  # the same batch committed again after a restart
    write(spark.createDataFrame([("a", 2)], "name string, visits long"), 1)
    got = sorted(tuple(r) for r in read_upsert_table(spark, table, ["name"]).collect())
    assert got == [("a", 2), ("b", 1)]


def test_rule_routing_stream_matches_batch(spark, small):
    from eventide.plans import messages
    from eventide.streaming import routing

    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "click_messages", 4, os.path.join(tmp, "in"))
    root = os.path.join(tmp, "routed")
    run_bounded(routing.start_routing(
        _stream_of(spark, folder, "click_messages"),
        lambda s: read_table(s, small, "rule_updates"),
        root,
        os.path.join(tmp, "ckpt"),
    ))
    got = sorted(tuple(r) for r in routing.routed_messages(spark, root).collect())
    assert got == sorted(tuple(r) for r in messages.rule_broadcast_routing(spark, small).collect())


def test_running_top_users_stream_matches_batch(spark, small):
    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "click_events", 3, os.path.join(tmp, "in"))
    stream = (
        _stream_of(spark, folder, "click_events")
        .dropDuplicates(["seq"])
        .where(F.col("url").isNotNull() & F.col("name").isNotNull())
    )
    _collect_memory(stateful.running_top_users_stream(stream), "top_users_out")
    got = sorted(tuple(r) for r in spark.table("top_users_out").collect())
    expect = sorted(tuple(r) for r in click_jobs.url_running_top_users(spark, small).collect())
    assert got == expect


def test_running_leader_stream_matches_batch(spark, small):
    from eventide.streaming import leader

    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "click_events", 3, os.path.join(tmp, "in"))
    stream = _stream_of(spark, folder, "click_events").dropDuplicates(["seq"]).where(
        F.col("name").isNotNull() & (F.col("name") != click_jobs.DEFAULT_EXCLUDED_USER)
    )
    root = os.path.join(tmp, "leader")
    run_bounded(leader.start_leader(stateful.running_count_stream(stream), root, os.path.join(tmp, "ckpt")))
    got = sorted(tuple(r) for r in leader.leader_rows(spark, root).collect())
    expect = sorted(tuple(r) for r in click_jobs.click_running_leader(spark, small).collect())
    assert got == expect


def test_hourly_uv_sketches_merge_within_bound(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, sf001, "click_events", 5, os.path.join(tmp, "in"))
    table = os.path.join(tmp, "uv")
    run_bounded(jobs.start_hourly_uv_sketches(_stream_of(spark, folder, "click_events"), table, os.path.join(tmp, "c")))
    got = {r.hour_start: (r.pv, r.uv_approx) for r in jobs.read_hourly_uv(spark, table, with_open_hour=True).collect()}
    closed = {r.hour_start for r in jobs.read_hourly_uv(spark, table).collect()}
    assert closed == set(got) - {max(got)}
    exact = (
        read_table(spark, sf001, "click_events")
        .dropDuplicates(["seq"])
        .groupBy(F.date_trunc("hour", "arrival_ts").alias("h"))
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("name").alias("uv"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        pv, uv = got[r.h]
        assert pv == r.pv
        assert abs(uv - r.uv) <= 0.02 * r.uv


def test_stream_registered_as_view_is_queried_with_sql(spark, small):
    from eventide.plans import sensors

    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "sensor_readings", 2, os.path.join(tmp, "in"))
    rows = jobs.rows_for_id_stream(_stream_of(spark, folder, "sensor_readings"), sensors.DEFAULT_SENSOR)
    assert rows.isStreaming
    _collect_memory(rows, "rows_for_id_out")
    got = sorted(tuple(r) for r in spark.table("rows_for_id_out").collect())
    assert got == sorted(tuple(r) for r in sensors.sensor_rows_for_id(spark, small).collect())


def test_ingest_stream_splits_valid_and_quarantined(spark, small):
    from eventide.operators.records import parse_click_messages
    from eventide.plans import messages
    from eventide.streaming.upsert import read_log

    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "click_messages", 3, os.path.join(tmp, "in"))
    root = os.path.join(tmp, "ingest")
    run_bounded(jobs.start_ingest(_stream_of(spark, folder, "click_messages"), parse_click_messages, "seq", "value",
                                  ["name", "url", "ts_ms"], root, os.path.join(tmp, "c")))
    valid = read_log(spark, os.path.join(root, "valid")).drop("epoch")
    assert sorted(tuple(r) for r in valid.collect()) == sorted(
        tuple(r) for r in messages.ingest_click_lines(spark, small).collect())
    rejected = read_log(spark, os.path.join(root, "quarantine")).count()
    assert valid.count() + rejected == read_table(spark, small, "click_messages").count()


def test_event_time_url_counts_stream_emits_closed_windows(spark, small):
    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = os.path.join(tmp, "in")
    read_table(spark, small, "click_events").coalesce(1).write.parquet(os.path.join(folder, "part000"))
    # A click far in the future, made up for the test, moves the watermark past every real window.
    closer = spark.createDataFrame(
        [(10**12, "closer", "/closer", 10**13, datetime.datetime(2100, 1, 1))], SCHEMAS["click_events"]
    )
    closer.coalesce(1).write.parquet(os.path.join(folder, "part001"))
    stream = _stream_of(spark, folder, "click_events").dropDuplicates(["seq"])
    _collect_memory(jobs.event_time_url_counts(stream), "event_counts_out")
    got = sorted(tuple(r) for r in spark.table("event_counts_out").where("url != '/closer'").collect())
    kept = read_table(spark, small, "click_events").dropDuplicates(["seq"]).where("ts_ms is not null and url is not null")
    expect = (
        kept.withColumn("s", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(5000)))
        .groupBy("url", "s")
        .agg(F.count(F.lit(1)).alias("views"))
        .select("url", "s", (F.col("s") + 5000).alias("e"), "views")
    )
    assert got == sorted(tuple(r) for r in expect.collect())


def test_running_and_grouped_sums_match_batch(spark, small):
    from eventide.plans import sensors

    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "sensor_readings", 3, os.path.join(tmp, "in"))
    _collect_memory(stateful.running_sum_stream(_stream_of(spark, folder, "sensor_readings").dropDuplicates(["seq"])), "sums_out")
    got = sorted(tuple(r) for r in spark.table("sums_out").collect())
    assert got == sorted(tuple(r) for r in sensors.running_keyed_sum(spark, small).collect())

    table = os.path.join(tmp, "sums")
    run_bounded(jobs.start_level_sums(_stream_of(spark, folder, "sensor_readings"), table, os.path.join(tmp, "c")))
    got = sorted(tuple(r) for r in read_upsert_table(spark, table, ["id"]).select("id", "vc_sum").collect())
    assert got == sorted(tuple(r) for r in sensors.table_aggregate_sum(spark, small).collect())


def test_combined_watermark_stream_matches_batch(spark, small):
    """The second half of the rows comes after a restart."""
    from eventide.operators.eventtime import seconds_to_ms
    from eventide.operators.setops import tagged_union
    from eventide.plans import sensors
    from eventide.streaming.watermarks import marked_rows, start_combined_watermark

    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    left = sensors.readings(spark, small).dropDuplicates(["seq"]).select("seq", "id", "ts", "vc")
    both = tagged_union(left, sensors.valid_lines(spark, small), *sensors.FEEDS).withColumn("event_ms", seconds_to_ms(F.col("ts")))
    source, root = os.path.join(tmp, "in"), os.path.join(tmp, "out")
    edges = [-1, *both.approxQuantile("seq", [0.01, 0.5], 0.0), 2**62]
    for low, high in zip(edges, edges[1:]):
        both.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(both.schema).parquet(source)
        run_bounded(start_combined_watermark(stream, root, os.path.join(tmp, "c"), sensors.FEEDS, "event_ms"))
    expected = sensors.sensor_union_watermark(spark, small)
    got = marked_rows(spark, root).select(expected.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_running_words_stream_matches_batch(spark, small):
    tmp = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    folder = _split_by_seq(spark, small, "text_lines", 2, os.path.join(tmp, "in"))
    _collect_memory(stateful.running_words_stream(_stream_of(spark, folder, "text_lines")), "running_words_out")
    got = sorted(tuple(r) for r in spark.table("running_words_out").collect())
    assert got == sorted(tuple(r) for r in text_jobs.stream_word_running_count(spark, small).collect())


def test_two_streams_of_different_types_merge(spark, small):
    from eventide.operators.setops import comap
    from eventide.plans import sensors
    from eventide.sources.tables import stream_table

    levels = stream_table(spark, small, "sensor_readings").dropDuplicates(["seq"])
    merged = comap(levels, F.col("vc"), stream_table(spark, small, "click_messages"), F.col("value"))
    assert merged.isStreaming
    _collect_memory(merged, "merged_out")
    got = sorted((tuple(r) for r in spark.table("merged_out").collect()), key=str)
    assert got == sorted((tuple(r) for r in sensors.comap_merge(spark, small).collect()), key=str)
