"""The bucketed jump-alert plan against a direct sequential fold."""

import random
import time

from eventide.operators.alerts import apply_function, bucket_function, fold_alerts, jump_alerts
from eventide.sources.tables import read_table


def _final_baseline(levels, incoming, threshold):
    base = incoming
    for v in levels:
        if base is None or abs(v - base) < threshold:
            base = v
    return base


def test_bucket_function_matches_direct_fold():
    rnd = random.Random(5)
    for _ in range(300):
        n = rnd.randint(1, 30)
        level = rnd.randint(-50, 50)
        levels = []
        for _ in range(n):
            step = rnd.choice([0, 1, -1, 2, -2, 15, -15, 40, -40])
            level += step
            levels.append(level if rnd.random() > 0.1 else level + rnd.choice([30, -30]))
        threshold = rnd.choice([1, 5, 10])
        segments, start_out = bucket_function(levels, threshold)
        assert apply_function(segments, start_out, None) == _final_baseline(levels, None, threshold)
        for b in range(-120, 121, 3):
            assert apply_function(segments, start_out, b) == _final_baseline(levels, b, threshold)


def test_fold_alerts_example():
    assert fold_alerts([10, 15, 25, 26, 16, 6], None, 10) == [(2, 15), (3, 15), (5, 16)]


def test_bucketed_plan_matches_sequential_fold(spark):
    rnd = random.Random(9)
    rows, seq = [], 0
    levels = {"hot": 100, "a": 0, "b": 500}
    for _ in range(1500):
        sid = rnd.choice(["hot"] * 6 + ["a", "b"])
        step = rnd.choice([0, 1, -1, 3, -3, 12, -12, 25])
        levels[sid] += step
        seq += rnd.randint(1, 5)
        vc = levels[sid] + (rnd.choice([20, -20]) if rnd.random() < 0.05 else 0)
        rows.append((seq, sid, seq // 10, None if rnd.random() < 0.02 else vc))
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    got = sorted(tuple(r) for r in jump_alerts(df, 10, rows_per_bucket=37, min_buckets=11).collect())

    expect = []
    for sid in levels:
        mine = [r for r in rows if r[1] == sid and r[3] is not None]
        for pos, base in fold_alerts([r[3] for r in mine], None, 10):
            s, i, ts, vc = mine[pos]
            expect.append((s, i, ts, vc, base))
    assert got == sorted(expect)


def test_steadily_rising_levels_take_little_time():
    levels = list(range(100_000))
    started = time.process_time()
    segments, start_out = bucket_function(levels, 10)
    assert (segments, start_out) == ([(-9, 100_008, 99_999)], 99_999)
    assert time.process_time() - started < 10


def test_readings_are_shuffled_once(spark, sf0001):
    alerts = jump_alerts(read_table(spark, sf0001, "sensor_readings"), dedup=True)
    alerts.collect()
    plan = alerts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    by_bucket = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "REPARTITION_BY_COL" in line]
    assert sum("__scan_bucket" in line and "ReusedExchange" not in line for line in by_bucket) == 1
