"""Documented cases and odd rows, on tables the tests build."""

import datetime as dt
import random

from pyspark.sql import functions as F

from eventide.plans import clicks, messages, sensors, text
from eventide.sinks import kv
from tests.helpers import rows, write_tables

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _click(seq, name, url, ts_ms, arrival_s=0):
    return (seq, name, url, ts_ms, T0 + dt.timedelta(seconds=arrival_s))


def test_word_pieces_follow_single_space_split(spark):
    d = write_tables(spark, {"text_lines": [(1, "f", 1, " a  b  "), (2, "f", 2, ""), (3, "f", 3, "  ")]})
    assert rows(text.batch_word_count(spark, d), "word", "count") == [("", 3), ("a", 1), ("b", 1)]
    running = rows(text.stream_word_running_count(spark, d), "seq", "pos", "word", "count")
    assert running == [(1, 0, "", 1), (1, 1, "a", 1), (1, 2, "", 2), (1, 3, "b", 1), (2, 0, "", 3)]


def test_running_counts_of_three_lines(spark):
    d = write_tables(spark, {"text_lines": [(1, "f", 1, "a b"), (2, "f", 2, "a c"), (3, "f", 3, "a d")]})
    got = [r["count"] for r in text.stream_word_running_count(spark, d).orderBy("seq", "pos").collect()]
    assert got == [1, 1, 2, 1, 3, 1]


def test_running_leader_latest_row_wins_ties(spark):
    names = ["a", "b", "b", "a", "c"]
    d = write_tables(spark, {"click_events": [_click(i, n, "/", 1000 * i) for i, n in enumerate(names)]})
    got = [(r.leader, r.visits) for r in clicks.click_running_leader(spark, d).orderBy("seq").collect()]
    assert got == [("a", 1), ("b", 1), ("b", 2), ("a", 2), ("a", 2)]


def test_visit_count_excludes_name_and_counts_copies_once(spark):
    d = write_tables(spark, {"click_events": [
        _click(1, "u", "/", 1), _click(2, "sisi", "/", 2), _click(3, "u", None, None),
        _click(3, "u", None, None), _click(4, None, "/", 4), _click(5, "u ", "/", 5),
    ]})
    got = rows(clicks.click_visit_running_count(spark, d), "seq", "name", "visits")
    assert got == [(1, "u", 1), (3, "u", 2), (5, "u ", 1)]


def test_jump_alert_keeps_baseline_while_alerting(spark):
    levels = [10, 15, 25, 26, 16, 6]
    d = write_tables(spark, {"sensor_lines": [(i, f"s {i} {v}") for i, v in enumerate(levels)]})
    got = rows(sensors.sensor_jump_alert(spark, d), "seq", "vc", "baseline")
    assert got == [(2, 25, 15), (3, 26, 15), (5, 6, 16)]


def test_window_firings_with_allowed_lateness(spark):
    secs = [1, 3, 7, 2, 10, 4, 12]
    d = write_tables(spark, {
        "sensor_lines": [(i, f"s {t} 1") for i, t in enumerate(secs)],
        "sensor_readings": [(i, "s", t, 1) for i, t in enumerate(secs)],
    })
    got = rows(sensors.sensor_window_lateness(spark, d), "window_start_ms", "firing", "readings")
    assert got == [(0, 1, 2), (0, 2, 3), (5000, 1, 1), (10000, 1, 2)]
    side = rows(sensors.late_side_output(spark, d), "seq", "ts", "window_start_ms")
    assert side == [(5, 4, 0)]
    final = rows(sensors.window_allowed_lateness(spark, d), "window_start_ms", "readings")
    assert final == [(0, 3), (5000, 1), (10000, 2)]


def test_window_join_and_interval_join_examples(spark):
    d = write_tables(spark, {
        "click_events": [_click(1, "a", "/", 1000), _click(2, "b", "/", 1000), _click(3, "a", "/", 2000), _click(4, "b", "/", 2000)],
        "cart_actions": [(10, "a", "cart", 3000), (11, "b", "cart", 3000), (12, "a", "pay", 4000),
                         (13, "b", "pay", 4000), (14, "b", "pay", 7000)],
    })
    assert clicks.click_window_join(spark, d).count() == 4
    d2 = write_tables(spark, {
        "click_events": [_click(1, "k", "/", 1000), _click(2, "k", "/", 4000)],
        "cart_actions": [(10, "k", "c", 1000), (11, "k", "c", 3000), (12, "k", "c", 2000), (13, "k", "c", 5000), (14, "k", "c", 6000)],
    })
    pairs = rows(clicks.click_interval_join(spark, d2), "click_ts_ms", "cart_ts_ms")
    assert pairs == [(1000, 1000), (1000, 2000), (1000, 3000), (4000, 2000), (4000, 3000), (4000, 5000), (4000, 6000)]


def test_event_time_window_examples(spark):
    d = write_tables(spark, {"click_events": [_click(1, "u", "/x", 0), _click(2, "u", "/x", 4999), _click(3, "u", "/x", 5000)]})
    assert rows(clicks.url_tumbling_event_count(spark, d), "window_start_ms", "views") == [(0, 2), (5000, 1)]
    d2 = write_tables(spark, {"click_events": [_click(1, "u", "/x", 1000), _click(2, "u", "/x", 3000), _click(3, "u", "/x", 6000)]})
    got = rows(clicks.url_sliding_event_count(spark, d2), "window_start_ms", "views")
    assert got == [(-3000, 1), (0, 2), (3000, 2), (6000, 1)]


def test_negative_times_floor_into_windows(spark):
    d = write_tables(spark, {"click_events": [_click(1, "u", "/x", -7000)]})
    assert rows(clicks.url_tumbling_event_count(spark, d), "window_start_ms", "window_end_ms") == [(-10000, -5000)]


def test_rule_routing_example(spark):
    d = write_tables(spark, {
        "click_messages": [(1, "d1", T0), (3, "d2", T0), (5, "d3", T0), (7, "d4", T0), (8, None, T0)],
        "rule_updates": [(2, "1", T0), (4, "2", T0), (6, "9", T0)],
    })
    got = rows(messages.rule_broadcast_routing(spark, d), "value", "action")
    assert got == [("d2", "add"), ("d3", "subtract")]


def test_kv_payload_and_latest_wins(spark):
    d = write_tables(spark, {"click_messages": [(1, "u /a 2000", T0), (2, "u /b 1000", T0), (3, "v /c 120", T0)]})
    got = dict(rows(messages.click_kv_upsert(spark, d), "key", "value"))
    assert got["u"] == "Event{name='u', url='/b', timeStamp=1970-01-01 00:00:01.0}"
    assert got["v"] == "Event{name='v', url='/c', timeStamp=1970-01-01 00:00:00.12}"


def test_click_message_parsing_rules(spark):
    # Raw messages made up for the test: tabs, doubled spaces, carriage returns, signs, overflow.
    values = ["u /a 5", "u\t/a 5", "u  /a 5", "u /a 5\r", "u /a +5 extra", "u /a", "", None,
              "u /a 99999999999999999999", "u /a -0", " u /a 5"]
    d = write_tables(spark, {"click_messages": [(i, v, T0) for i, v in enumerate(values)]})
    got = rows(messages.ingest_click_lines(spark, d), "seq", "name", "url", "ts_ms")
    assert got == [(0, "u", "/a", 5), (4, "u", "/a", 5), (9, "u", "/a", 0)]
    report = dict(rows(messages.click_message_quality_report(spark, d), "status", "messages"))
    assert report == {"valid": 3, "short": 3, "bad_millis": 4, "null": 1}


def test_csv_lines_parse_with_quarantine(spark):
    lines = ["s1,1,2", '"s2",3,4', "s3,5,6\r", "", "id,ts,vc", "s4,,1", "s5,1,2,3", "s6,1,2.5", "s7, 1,2", ",1,2"]
    d = write_tables(spark, {"sensor_csv": [(i, v) for i, v in enumerate(lines)]})
    got = rows(sensors.scan_csv_table(spark, d), "line_no", "id", "ts", "vc")
    assert got == [(0, "s1", 1, 2), (1, "s2", 3, 4), (2, "s3", 5, 6)]
    assert spark.table(sensors.CSV_TABLE_VIEW).count() == 3
    from eventide.operators.records import quarantine

    reasons = dict(rows(quarantine(sensors.parsed_csv(spark, d), "line_no", "line"), "line_no", "reason"))
    assert reasons == {4: "bad_ts", 5: "bad_ts", 6: "field_count", 7: "bad_level", 8: "bad_ts", 9: "empty_id"}


def test_changelog_examples(spark):
    levels = [("sensor_1", 10), ("sensor_1", 20), ("sensor_2", 30), ("sensor_1", 40), ("sensor_1", 50), ("sensor_2", 60)]
    ordered = sorted(levels, key=lambda x: x[1])
    d = write_tables(spark, {
        "sensor_readings": [(i, s, 100 * v, v) for i, (s, v) in enumerate(ordered)],
        "sensor_csv": [(i, f"{s},{100 * v},{v}") for i, (s, v) in enumerate(ordered)],
    })
    got = [(r.op, r.vc_sum) for r in sensors.sensor_csv_sum_changelog(spark, d, "sensor_1").orderBy("line_no", "pos").collect()]
    assert got == [("+I", 10), ("-U", 10), ("+U", 30), ("-U", 30), ("+U", 70), ("-U", 70), ("+U", 120)]
    thr = [(r.op, r.id, r.vc_sum) for r in sensors.sensor_threshold_sum_changelog(spark, d).orderBy("seq", "pos").collect()]
    assert thr == [("+I", "sensor_2", 30), ("+I", "sensor_1", 40), ("-U", "sensor_1", 40), ("+U", "sensor_1", 90),
                   ("-U", "sensor_2", 30), ("+U", "sensor_2", 90)]
    assert rows(sensors.table_aggregate_sum(spark, d), "id", "vc_sum") == [("sensor_1", 90), ("sensor_2", 90)]


def test_union_watermark_takes_the_minimum(spark):
    d = write_tables(spark, {
        "sensor_readings": [(1, "s", 20, 1)],
        "sensor_lines": [(2, "s 6 1"), (3, "s 7 1")],
    })
    got = rows(sensors.sensor_union_watermark(spark, d), "seq", "watermark_ms")
    assert got == [(1, None), (2, None), (3, 5999)]


def test_comap_fillers_are_values(spark):
    d = write_tables(spark, {
        "sensor_readings": [(i, "s", i, i) for i in range(1, 7)],
        "click_messages": [(i, c, T0) for i, c in enumerate("abcdef")],
    })
    got = rows(sensors.comap_merge(spark, d), "n", "s")
    assert got == sorted([(i, "") for i in range(1, 7)] + [(0, c) for c in "abcdef"])


def _brute_running_top(events, k=3):
    counts, out = {}, []
    for seq, url, name in sorted(events):
        counts[(url, name)] = counts.get((url, name), 0) + 1
        ranked = sorted(((c, n) for (u, n), c in counts.items() if u == url), key=lambda x: (-x[0], x[1]))[:k]
        out += [(seq, url, r, n, c) for r, (c, n) in enumerate(ranked, start=1)]
    return sorted(out)


def test_running_top_users_example_and_brute_force(spark):
    ex = [(1, "x", "a"), (2, "x", "b"), (3, "y", "a"), (4, "x", "b")]
    d = write_tables(spark, {"click_events": [_click(s, n, u, s) for s, u, n in ex]})
    got = rows(clicks.url_running_top_users(spark, d), "seq", "url", "rank", "name", "visits")
    assert got == _brute_running_top(ex)

    rnd = random.Random(3)
    events = [(s, rnd.choice(["/", "/", "/", "/a", "/b"]), rnd.choice(["p", "q", "r", "s", "t", "P"])) for s in range(400)]
    d2 = write_tables(spark, {"click_events": [_click(s, n, u, s) for s, u, n in events]})
    from eventide.operators.running_topk import running_top_k
    from eventide.operators.scan import prefix_scan, running_count

    base = clicks.clicks(spark, d2).select("seq", "url", "name")
    pair = prefix_scan(base, "seq", [running_count("visits")], keys=["url", "name"], rows_per_bucket=13, min_buckets=5)
    out = running_top_k(pair, "url", "name", "visits", "seq", rows_per_bucket=17, min_buckets=6)
    assert rows(out, "seq", "url", "rank", "name", "visits") == _brute_running_top(events)


def test_kv_sink_last_write_wins_one_client_per_task(spark, tmp_path):
    store = tmp_path / "store"
    store.mkdir()

    class FileClient:
        """A stand-in store for the test: one file per key."""

        def __init__(self):
            self.closed = False

        def set(self, key, value):
            (store / key).write_text(value)

        def close(self):
            self.closed = True

    df = spark.createDataFrame([("u", "first", 1), ("u", "second", 2), ("v", "only", 1)], "key string, value string, seq long")
    kv.upsert_latest(df, "key", "value", "seq", FileClient)
    assert {p.name: p.read_text() for p in store.iterdir()} == {"u": "second", "v": "only"}


def test_uv_estimate_within_two_percent(spark, sf001):
    got = clicks.window_uv_approx(spark, sf001).collect()
    exact = (
        clicks.clicks(spark, sf001)
        .dropDuplicates(["seq"])
        .groupBy(F.date_trunc("hour", "arrival_ts").alias("h"))
        .agg(F.count_distinct("name").alias("uv"), F.count(F.lit(1)).alias("pv"))
        .collect()
    )
    exact = {r.h: (r.pv, r.uv) for r in exact}
    for r in got:
        pv, uv = exact[r.hour_start]
        assert r.pv == pv
        assert abs(r.uv_approx - uv) <= 0.02 * uv


def test_lag_report_percentiles_are_close_to_exact(spark, sf001):
    import numpy as np

    got = {r.hour_start: r for r in clicks.click_lag_report(spark, sf001).collect()}
    lags = (
        clicks.clicks(spark, sf001)
        .dropDuplicates(["seq"])
        .where("ts_ms is not null")
        .select(F.date_trunc("hour", "arrival_ts").alias("h"),
                ((F.unix_micros("arrival_ts") - F.col("ts_ms") * 1000) / 1000.0).alias("lag"))
        .toPandas()
    )
    assert len(got) == lags["h"].nunique()
    for h, part in lags.groupby("h"):
        r = got[h.to_pydatetime()] if h.to_pydatetime() in got else got[h]
        values = np.sort(part["lag"].to_numpy())
        assert r.clicks == len(values)
        assert r.max_lag_ms == values[-1]
        n = len(values)
        for q, v in ((0.5, r.p50_lag_ms), (0.99, r.p99_lag_ms)):
            # The value's rank may be off from q * n by about n / accuracy.
            first, last = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            gap = max(0.0, first - q * n, q * n - last)
            assert gap <= 3 * n / 10_000 + 1


def test_window_with_only_late_rows_fires_once_per_late_row(spark):
    # Seconds 8, 3, 4: window [0, 5) gets no on-time row; 3 and 4 arrive within the allowed lateness.
    d = write_tables(spark, {"sensor_lines": [(1, "s 8 1"), (2, "s 3 1"), (3, "s 4 1")]})
    got = rows(sensors.sensor_window_lateness(spark, d), "window_start_ms", "firing", "readings")
    assert got == [(0, 1, 1), (0, 2, 2), (5000, 1, 1)]
