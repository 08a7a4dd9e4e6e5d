import random

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators.scan import add_bucket, bucket_width, prefix_scan, running_count, running_max, running_sum
from tests.helpers import rows


def _rows(n=300, seed=7):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(-5000, 100000), n)
    return [(s, rnd.choice(["a", "b", "c", "hot", "hot", "hot"]), rnd.choice([None, 1, 5, -3, 10])) for s in seqs]


def test_keyed_running_sum_and_count_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    out = prefix_scan(
        df, "seq", [running_sum("s", "v"), running_count("n")], keys=["k"], rows_per_bucket=7, min_buckets=3
    ).toPandas().set_index("seq").sort_index()
    pdf = pd.DataFrame(rows, columns=["seq", "k", "v"]).sort_values("seq")
    for seq, k, _ in rows:
        prior = pdf[(pdf.k == k) & (pdf.seq <= seq)]
        assert out.loc[seq, "n"] == len(prior)
        expect = prior.v.dropna().sum() if prior.v.notna().any() else None
        got = out.loc[seq, "s"]
        assert (pd.isna(got) and expect is None) or got == expect


def test_global_exclusive_max_matches_brute_force(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    out = prefix_scan(df, "seq", [running_max("m", "v")], inclusive=False, rows_per_bucket=5, min_buckets=2)
    got = {r.seq: r.m for r in out.collect()}
    for seq, _, _ in rows:
        prior = [v for s, _, v in rows if s < seq and v is not None]
        assert got[seq] == (max(prior) if prior else None)


def test_dedup_drops_identical_copies(spark):
    rows = [(1, "a", 1), (2, "a", 1), (2, "a", 1), (3, "a", 1)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    out = prefix_scan(df, "seq", [running_count("n")], keys=["k"], dedup=True, rows_per_bucket=1, min_buckets=2)
    assert sorted((r.seq, r.n) for r in out.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_struct_max_breaks_ties_by_order(spark):
    rows = [(1, "a", 1), (2, "b", 1), (3, "b", 2), (4, "a", 2), (5, "c", 1)]
    df = spark.createDataFrame(rows, "seq long, name string, visits long")
    out = prefix_scan(
        df, "seq", [running_max("best", F.struct("visits", "seq", "name"))], rows_per_bucket=2, min_buckets=2
    )
    got = [(r.seq, r.best.name, r.best.visits) for r in out.orderBy("seq").collect()]
    assert got == [(1, "a", 1), (2, "b", 1), (3, "b", 2), (4, "a", 2), (5, "a", 2)]


def test_a_far_off_order_value_leaves_the_other_buckets_small(spark):
    df = spark.range(10_000).union(spark.createDataFrame([(2**62,), (-(2**62),)], "id long"))
    bucketed = add_bucket(df, "id", bucket_width(df, "id", rows_per_bucket=100, min_buckets=1))
    assert bucketed.groupBy("__scan_bucket").count().agg(F.max("count")).first()[0] <= 200
    out = prefix_scan(df, "id", [running_count("n")], rows_per_bucket=100, min_buckets=1)
    assert [r.n for r in out.orderBy("id").collect()] == list(range(1, 10_003))


def test_clusters_of_order_values_are_split_into_small_buckets(spark):
    # Made up: ten runs of consecutive numbers with wide gaps between them.
    df = spark.range(10_000).select((F.col("id") + F.floor(F.col("id") / 1000) * 10**12).alias("id"))
    bucketed = add_bucket(df, "id", bucket_width(df, "id", rows_per_bucket=100, min_buckets=1))
    assert bucketed.groupBy("__scan_bucket").count().agg(F.max("count")).first()[0] <= 200
    out = prefix_scan(df, "id", [running_count("n")], rows_per_bucket=100, min_buckets=1)
    assert [r.n for r in out.orderBy("id").collect()] == list(range(1, 10_001))


def test_buckets_of_some_keys_kept_together_give_the_same_values(spark):
    given = [(i, "/" if i % 3 else f"/{i % 4}", f"u{i * i % 7}", None if i % 5 else i) for i in range(300)]
    df = spark.createDataFrame(given + given[::4], "seq long, url string, name string, v long")
    aggs = [running_count("n"), running_sum("total", "v"), running_max("top", "v")]
    options = {"keys": ["url", "name"], "dedup": True, "rows_per_bucket": 20, "min_buckets": 4}
    for inclusive in (True, False):
        plain, together = (
            rows(prefix_scan(df, "seq", aggs, inclusive=inclusive, together=some, **options), "seq", "url", "name", "n", "total", "top")
            for some in ([], ["url"])
        )
        assert len(plain) == 300
        assert together == plain


def test_values_after_each_bucket(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(8)] + [(0, "a")], "seq long, name string")
    ends = prefix_scan(df, "seq", [running_count("n")], keys=["name"], dedup=True, width=[4.0], bucket_ends=True)
    assert rows(ends, "name", "__scan_bucket", "n") == [("a", 0, 2), ("a", 1, 4), ("b", 0, 2), ("b", 1, 4)]
