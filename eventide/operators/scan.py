"""Ordered prefix aggregates ("running" values) that scale past one task.

Many jobs need, for every row, an aggregate over the rows that arrived
before it: a user's running visit count, a sensor's running level sum,
or the greatest event time seen so far over the whole input (the
watermark). Written naively as ``Window.partitionBy(key).orderBy(seq)``
the work for a key lands in one task, and with no key at all the whole
table lands in one task.

``prefix_scan`` splits the order column into buckets of about
``rows_per_bucket`` rows and computes the aggregate in two phases:

1. inside each (key, bucket) a window over the rows of that bucket only;
2. per (key, bucket) a total, and over those totals an exclusive running
   aggregate by bucket (the carry-in of every earlier bucket), which is a
   small table (one row per non-empty key and bucket);

then joins the carry-in back on (key, bucket) and combines the two. A hot
key is spread over as many tasks as it has buckets, and the global case
(no key) is no longer a single-partition window over the fact rows.

The totals of a maximum or minimum, and of inputs without copies, are taken
before the rows move: each task hands on one row per key and bucket, and
the fact rows are shuffled once.

The buckets lie between quantiles of the order column, so they hold about
equally many rows however the order values are spread: evenly, in clusters
with wide gaps between them, or with a few far-off values. The number of rows
also sets the number of tasks, so a task's share of the rows, and the memory
it sorts them in, does not grow with the table. A job starts with this one
pass over the order column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1 << 20

# About how many rows a task sorts at once.
ROWS_PER_TASK = 1 << 19

# Quantiles of the order column that are read; more buckets than these divide the values between two of them evenly.
QUANTILES = 1000

_BUCKET = "__scan_bucket"


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` is sum, count, max or min of ``expr``."""

    name: str
    kind: str
    expr: Column


def running_sum(name: str, expr: Column | str) -> Agg:
    return Agg(name, "sum", _col(expr))


def running_count(name: str, expr: Column | str | None = None) -> Agg:
    return Agg(name, "count", F.lit(1) if expr is None else _col(expr))


def running_max(name: str, expr: Column | str) -> Agg:
    return Agg(name, "max", _col(expr))


def running_min(name: str, expr: Column | str) -> Agg:
    return Agg(name, "min", _col(expr))


def _col(expr: Column | str) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


_WITHIN = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_TOTAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, within: Column, carry: Column) -> Column:
    if kind == "count":
        return F.coalesce(within, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "sum":
        return F.when(within.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(within, F.lit(0)) + F.coalesce(carry, F.lit(0))
        )
    if kind == "max":
        return F.greatest(within, carry)
    return F.least(within, carry)


def _width_and_rows(df: DataFrame, order: str, rows_per_bucket: int, min_buckets: int) -> tuple[list[float], int]:
    """The order values between buckets of about ``rows_per_bucket`` rows, and the number of rows."""
    shares = F.expr(f"array({', '.join(f'{i / QUANTILES}D' for i in range(QUANTILES + 1))})")
    quantiles, rows = df.agg(F.percentile_approx(order, shares, 10 * QUANTILES), F.count(order)).first()
    # Two buckets at least, since a Bucketizer needs a value between them.
    n_buckets = max(2, min_buckets, math.ceil(rows / rows_per_bucket))
    places = np.arange(1, n_buckets) / n_buckets * QUANTILES
    between = np.interp(places, np.arange(QUANTILES + 1), np.array(quantiles or [0] * (QUANTILES + 1), dtype=float))
    return np.unique(between + 0.0).tolist(), rows


def bucket_width(df: DataFrame, order: str, rows_per_bucket: int, min_buckets: int) -> list[float]:
    """How wide each bucket is, as the order values between buckets of about ``rows_per_bucket`` rows."""
    return _width_and_rows(df, order, rows_per_bucket, min_buckets)[0]


def add_bucket(df: DataFrame, order: str, width: Sequence[float]) -> DataFrame:
    """Add the bucket number (how many values of ``width`` are not above the order value) as ``__scan_bucket``."""
    splits = [-math.inf, *width, math.inf]
    found = Bucketizer(splits=splits, inputCol=order, outputCol=_BUCKET, handleInvalid="keep").transform(df)
    return found.withColumn(_BUCKET, F.col(_BUCKET).cast("long"))


def default_min_buckets(df: DataFrame) -> int:
    """At least one bucket per shuffle partition, so every task gets a share."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def deal(df: DataFrame, part: Sequence[str], rows: int | None) -> DataFrame:
    """``df`` with the rows of each ``part`` in one task, about ``ROWS_PER_TASK`` in each task at most.

    Adaptive execution merges small partitions until about one is left for
    each core. That suits ``rows`` up to this size for each core, and inputs
    of unknown size; for more rows the number of tasks is set here.
    """
    if rows is None or rows <= ROWS_PER_TASK * df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*part)
    return df.repartition(max(default_min_buckets(df), math.ceil(rows / ROWS_PER_TASK)), *part)


def without_copies(df: DataFrame, part: Sequence[str], orders: Sequence[str]) -> DataFrame:
    """One row for each place in ``orders`` within ``part``.

    Copies follow each other in the order that the windows after this need
    anyway, so no task holds its rows in a hash table.
    """
    place = F.struct(*orders)
    before = F.lag(place).over(Window.partitionBy(*part).orderBy(*orders))
    return df.withColumn("__copy", place.eqNullSafe(before)).where(~F.col("__copy")).drop("__copy")


def prefix_scan(
    df: DataFrame,
    order: str | Sequence[str],
    aggs: Sequence[Agg],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    dedup: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_buckets: int | None = None,
    width: Sequence[float] | None = None,
    costly_input: bool = False,
    keep_bucket: bool = False,
    rows: int | None = None,
    together: Sequence[str] = (),
    bucket_ends: bool = False,
    keep_order: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Add one running aggregate column per ``Agg``, ordered by ``order`` within ``keys``.

    ``order`` is a column name or a list of names compared in turn; the
    first one sets the buckets. ``width`` may pass a bucket width computed
    once with ``bucket_width`` so that chained scans share one pass over it.
    ``costly_input`` takes the totals from the shuffled rows, which is better
    when ``df`` is itself the result of a scan and the aggregates use all of
    its columns, since the shuffle is then written once and read twice.
    ``keep_bucket`` leaves the bucket number in ``__scan_bucket``, so that what
    follows can stay within a key and bucket and needs no further shuffle.
    ``rows`` may pass the number of rows along with ``width``; otherwise they
    are counted, except those of a costly input.
    ``together`` may name some of ``keys``; each task then gets whole buckets of
    these, so that what follows can stay within them and needs no further shuffle.
    ``bucket_ends`` gives one row per key and bucket instead, with the values
    after its last row. Scans of one input share their shuffles if it already
    has its bucket numbers (``add_bucket``).
    ``keep_order`` leaves each key and bucket in order, so that windows over them
    need no further sort; a task then looks up what was carried in by hash.
    ``in_place`` takes rows as ``keep_bucket`` left them, which saves a shuffle.

    ``inclusive`` includes the current row; otherwise only strictly earlier
    rows count, and a row with none gets null (0 for counts). ``order`` must
    be unique within a key after ``dedup`` (which drops rows repeating the
    same keys and order value; such repeats must be identical copies).
    Rows whose key is null are dropped.
    """
    keys = list(keys)
    orders = [order] if isinstance(order, str) else list(order)
    if min_buckets is None:
        min_buckets = default_min_buckets(df)
    part = keys + [_BUCKET]
    if width is None:
        # Without keys a bucket goes to one task whole, so several small ones even out the tasks.
        per_bucket = rows_per_bucket if keys else min(rows_per_bucket, max(1, ROWS_PER_TASK // 4))
        width, rows = _width_and_rows(df, orders[0], per_bucket, min_buckets)
    elif rows is None and not costly_input:
        rows = df.count()
    # Null keys form no group. Filtering them here, rather than letting the
    # optimizer infer the filter on one branch only, keeps both uses of the
    # staged rows identical so their shuffle is written once and reused.
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    bucketed = df if _BUCKET in df.columns else add_bucket(df, orders[0], width)
    dealt_by = [*(together or keys), _BUCKET]
    dealt = bucketed if in_place else deal(bucketed, dealt_by, rows)
    staged = without_copies(dealt, part, orders) if dedup else dealt

    copies_count = dedup and any(a.kind in ("sum", "count") for a in aggs)
    totals = (staged if copies_count or costly_input else bucketed).groupBy(*part).agg(*[_TOTAL[a.kind](a.expr).alias(f"__t_{a.name}") for a in aggs])
    carry_w = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = {f"__c_{a.name}": _CARRY[a.kind](F.col(f"__t_{a.name}")).over(carry_w) for a in aggs}
    if bucket_ends:
        after = [_combine(a.kind, F.col(f"__t_{a.name}"), F.col(f"__c_{a.name}")).alias(a.name) for a in aggs]
        return totals.withColumns(carried).select(*part, *after)
    carry = totals.select(*part, *[value.alias(name) for name, value in carried.items()])

    frame_end = Window.currentRow if inclusive else -1
    if together:
        # A join on all keys would deal the rows again. So what was carried in comes as a
        # first row of its key and bucket, which a key's first bucket does without.
        carry = carry.where(" or ".join(f"`{name}` is not null" for name in carried)).withColumn("__own", F.lit(False))
        both = dealt.withColumn("__own", F.lit(True)).unionByName(deal(carry, dealt_by, rows), allowMissingColumns=True)
        if dedup:
            both = without_copies(both, part, ["__own", *orders])
        in_order = Window.partitionBy(*part).orderBy("__own", *orders)
        within_w, so_far = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (frame_end, Window.currentRow))
        within = {f"__w_{a.name}": _WITHIN[a.kind](F.when(F.col("__own"), a.expr)).over(within_w) for a in aggs}
        joined = both.withColumns({**within, **{name: F.first(name).over(so_far) for name in carried}}).where("__own").drop("__own")
    else:
        within_w = Window.partitionBy(*part).orderBy(*orders).rowsBetween(Window.unboundedPreceding, frame_end)
        within = staged
        for a in aggs:
            within = within.withColumn(f"__w_{a.name}", _WITHIN[a.kind](a.expr).over(within_w))
        joined = within.join(carry.hint("shuffle_hash") if keep_order else carry, on=part, how="left")

    out = joined
    for a in aggs:
        out = out.withColumn(a.name, _combine(a.kind, F.col(f"__w_{a.name}"), F.col(f"__c_{a.name}")))
    return out.drop(*([] if keep_bucket else [_BUCKET]), *[f"__w_{a.name}" for a in aggs], *[f"__c_{a.name}" for a in aggs])


def exclusive_running_max(
    df: DataFrame,
    order: str,
    value: Column | str,
    out: str,
    dedup: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_buckets: int | None = None,
) -> DataFrame:
    """For each row, the greatest ``value`` among rows with a smaller ``order`` (global)."""
    return prefix_scan(
        df,
        order,
        [running_max(out, value)],
        inclusive=False,
        dedup=dedup,
        rows_per_bucket=rows_per_bucket,
        min_buckets=min_buckets,
    )
