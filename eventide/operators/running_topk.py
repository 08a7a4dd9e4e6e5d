"""After every row, the k items with the highest running counts in its group.

Input rows carry the item's running count in its group after that row
(from ``prefix_scan``), so counts only rise and only one item changes per
row. The top-k after a row then follows from the top-k before it and the
changed item alone. The same fact makes top-k lists of consecutive
stretches mergeable: the top-k after a stretch is the top-k of (the
top-k before it, each item's latest count inside the stretch).

That gives a three-step plan that never puts a whole group in one task:

1. per (group, bucket of the order column) the bucket's summary: each
   item's highest count in the bucket, keeping the best k (plain
   aggregates and a window group limit);
2. per group, a fold over its bucket summaries (k rows per bucket) giving
   the top-k entering each bucket;
3. per (group, bucket), a fold over the bucket's rows in order starting
   from that carry-in, emitting up to k rows per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, _BUCKET, add_bucket, bucket_width


def merge_top(top: list[tuple[int, str]], name: str, count: int, k: int) -> list[tuple[int, str]]:
    """Update a top-k list of ``(-count, name)`` pairs (sorted best first) with one item's new count."""
    entry = (-count, name)
    for i, (neg, n) in enumerate(top):
        if n == name:
            if entry < top[i]:
                top[i] = entry
                top.sort()
            return top
    if len(top) < k:
        top.append(entry)
        top.sort()
    elif entry < top[-1]:
        top[-1] = entry
        top.sort()
    return top


def running_top_k(
    df: DataFrame,
    group: str,
    item: str,
    count: str,
    order: str,
    k: int = 3,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_buckets: int | None = None,
    width: Sequence[float] | None = None,
    highest: DataFrame | None = None,
) -> DataFrame:
    """Rows ``order, group, rank, item, count`` (up to ``k`` per input row).

    Ties in count go to the smaller item in code point order. ``order``
    must be unique; ``group`` and ``item`` are non-null strings. ``width``
    may pass the bucket width already used to compute the counts. Counts that
    still have their bucket number stay in it; ``highest`` may then pass each
    item's highest count per group and bucket, which saves computing all counts
    twice.
    """
    if min_buckets is None:
        min_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    if _BUCKET in df.columns:
        staged = df.select(order, group, item, count, _BUCKET)
    else:
        base = df.select(order, group, item, count)
        if width is None:
            width = bucket_width(base, order, rows_per_bucket, min_buckets)
        staged = add_bucket(base, order, width)

    # 1. per (group, bucket): each item's highest count there, best k kept.
    per_item = staged.groupBy(group, _BUCKET, item).agg(F.max(count).alias(count)) if highest is None else highest
    w = Window.partitionBy(group, _BUCKET).orderBy(F.col(count).desc(), F.col(item))
    summary = per_item.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r")

    # 2. per group: the top-k entering each bucket, folded over bucket summaries
    #    (rows of one group are contiguous and ordered by bucket in a partition).
    carry_schema = T.StructType([
        T.StructField(group, T.StringType()),
        T.StructField(_BUCKET, T.LongType()),
        T.StructField("__carry", T.ArrayType(T.StructType([
            T.StructField("item", T.StringType()),
            T.StructField("count", T.LongType()),
        ]))),
    ])

    def carry_in(batches):
        current, bucket, top = None, None, []
        for pdf in batches:
            out_g, out_b, out_c = [], [], []
            for g, b, n, c in zip(pdf[group], pdf[_BUCKET], pdf[item], pdf[count]):
                if g != current:
                    current, bucket, top = g, None, []
                if b != bucket:
                    bucket = b
                    out_g.append(g)
                    out_b.append(int(b))
                    out_c.append([{"item": x, "count": -neg} for neg, x in top])
                top = merge_top(top, n, int(c), k)
            yield pd.DataFrame({group: out_g, _BUCKET: out_b, "__carry": out_c})

    carries = (
        summary.repartition(F.col(group))
        .sortWithinPartitions(group, _BUCKET)
        .mapInPandas(carry_in, carry_schema)
    )

    # 3. per (group, bucket): the row-by-row fold from the carry-in.
    out_schema = T.StructType([
        T.StructField(order, T.LongType()),
        T.StructField(group, T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField(item, T.StringType()),
        T.StructField(count, T.LongType()),
    ])

    def fold(batches):
        top: list[tuple[int, str]] = []
        for batch in batches:
            items, counts, sizes = [], [], []
            carries = batch.column("__carry")
            changes = zip(*(batch.column(c).to_pylist() for c in ("__place", item, count)))
            for row, (place, name, n) in enumerate(changes):
                if place == 1:
                    top = sorted((-e["count"], e["item"]) for e in carries[row].as_py() or [])
                top = merge_top(top, name, n, k)
                for neg, listed in top:
                    items.append(listed)
                    counts.append(-neg)
                sizes.append(len(top))
            rows = np.repeat(np.arange(len(sizes)), sizes)
            ranks = np.arange(1, len(rows) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(order).take(pa.array(rows)), batch.column(group).take(pa.array(rows)),
                    pa.array(ranks, pa.int32()), pa.array(items, pa.string()), pa.array(counts, pa.int64()),
                ],
                names=out_schema.names,
            )

    # The row number puts each group in order and keeps it in one task. It comes
    # before the join, which leaves this order alone, so no task sorts rows that
    # hold the top-k from before. The first row alone hands it on.
    place = F.row_number().over(Window.partitionBy(group, _BUCKET).orderBy(order))
    carried = F.when(F.col("__place") == 1, F.col("__carry")).alias("__carry")
    with_carry = staged.withColumn("__place", place).join(carries, on=[group, _BUCKET], how="left")
    placed = with_carry.select(order, group, item, count, "__place", carried)
    return placed.mapInArrow(fold, out_schema)


def top_k_final(df: DataFrame, groups: Sequence[str], item: str, k: int) -> DataFrame:
    """Final top-k items per group by row count (ties to the smaller item)."""
    counts = df.groupBy(*groups, item).agg(F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy(*groups).orderBy(F.col("visits").desc(), F.col(item))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
