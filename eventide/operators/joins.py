"""Event-time joins and the as-of rule lookup.

* ``window_join``: pairs with equal key in the same aligned window. The
  window start is part of the equi-join key, so a hot key is spread over
  its windows.
* ``interval_join``: pairs with equal key and ``lo <= right.t - left.t <= hi``.
  Both sides get a time bucket of width ``hi - lo`` (at least 1 ms); the
  right side is replicated into the neighbouring buckets it can reach, so
  the equi-join on (key, bucket) only compares rows that are close in
  time. A key with many rows no longer compares all its rows pairwise.
* ``asof_latest``: for each data row, the latest control row before it in
  a shared order, computed with the bucketed prefix scan instead of a
  range join or an unbounded broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.eventtime import floor_start
from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, prefix_scan, running_max

_TB = "__time_bucket"


def _co_partition(df: DataFrame, cols: Sequence[str], dedup_on: str | None) -> DataFrame:
    """Hash-partition by the join columns and drop copies inside that partitioning.

    The join columns include a time bucket, so no value of them collects an
    unbounded share of the rows, and the join reuses this partitioning
    instead of shuffling again.
    """
    staged = df.repartition(*[F.col(c) for c in cols])
    return staged.dropDuplicates([*cols, dedup_on]) if dedup_on else staged


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    size_ms: int,
    window_col: str = "window_start_ms",
    left_dedup: str | None = None,
    right_dedup: str | None = None,
) -> DataFrame:
    """Inner join of rows with equal ``keys`` in the same ``[start, start + size)`` window.

    ``left_dedup`` / ``right_dedup`` name a column whose repeated values
    are identical copies to drop (within the join's own shuffle).
    """
    cols = [*keys, window_col]
    lw = _co_partition(left.withColumn(window_col, floor_start(F.col(left_time), size_ms)), cols, left_dedup)
    rw = _co_partition(right.withColumn(window_col, floor_start(F.col(right_time), size_ms)), cols, right_dedup)
    return lw.join(rw, on=cols, how="inner")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower_ms: int,
    upper_ms: int,
    how: str = "inner",
    left_dedup: str | None = None,
    right_dedup: str | None = None,
) -> DataFrame:
    """Join rows with equal ``keys`` and ``left_time + lower <= right_time <= left_time + upper``.

    ``how`` is ``inner``, or ``mark`` for each left row once with whether
    it is ``matched``. Column names of the two sides must not clash except
    for ``keys``. ``left_dedup`` / ``right_dedup``
    name a column whose repeated values are identical copies to drop.
    """
    if upper_ms < lower_ms:
        raise ValueError("upper bound below lower bound")
    width = F.lit(max(upper_ms - lower_ms, 1)).cast("long")
    # A left row at t reaches right rows in [t + lower, t + upper]; with
    # buckets of ``width`` that range covers at most two adjacent buckets,
    # so each right row is offered to the bucket it is in and the one
    # before it. Times are compared by their difference, which never
    # overflows where it matters.
    earliest = F.coalesce(F.try_add(F.col(left_time), F.lit(lower_ms).cast("long")), F.lit(-(2**63)).cast("long"))
    lb = left.withColumn(_TB, F.call_function("div", earliest, width))
    own = F.call_function("div", F.col(right_time), width)
    rb = right.withColumn(_TB, F.explode(F.array(own, F.try_subtract(own, F.lit(1).cast("long")))))
    lb = _co_partition(lb, [*keys, _TB], left_dedup)
    rb = _co_partition(rb, [*keys, _TB], right_dedup)
    cond = [lb[k] == rb[k] for k in keys] + [
        lb[_TB] == rb[_TB],
        F.try_subtract(rb[right_time], lb[left_time]).between(lower_ms, upper_ms),
    ]
    if how == "mark":
        # The rows of a left row share its key and bucket, so they are brought together without moving.
        marked = lb.join(rb, on=cond, how="left").groupBy(*(lb[c] for c in lb.columns))
        return marked.agg(F.count(rb[right_time]).alias("matches")).select(
            *left.columns, (F.col("matches") > 0).alias("matched")
        )
    return lb.join(rb, on=cond, how="inner").select(
        *[lb[k] for k in keys],
        *[lb[c] for c in left.columns if c not in keys],
        *[rb[c] for c in right.columns if c not in keys],
    )


def asof_latest(
    data: DataFrame,
    control: DataFrame,
    order: str,
    control_value: str,
    out: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: the ``control_value`` of the control row with the greatest ``order`` below each data row.

    Data and control rows share the ``order`` column and never share a
    value. Rows of ``control`` with any ``order`` count, so a later control
    row never changes the result of an earlier data row.
    """
    marker = "__is_control"
    d = data.withColumn(marker, F.lit(False)).withColumn("__ctl", F.lit(None).cast("struct<o:bigint,v:string>"))
    c = control.select(
        F.col(order),
        F.lit(True).alias(marker),
        F.struct(F.col(order).cast("bigint").alias("o"), F.col(control_value).cast("string").alias("v")).alias("__ctl"),
    )
    both = d.unionByName(c, allowMissingColumns=True)
    scanned = prefix_scan(
        both, order, [running_max("__latest", "__ctl")], inclusive=False, rows_per_bucket=rows_per_bucket
    )
    return (
        scanned.where(~F.col(marker))
        .withColumn(out, F.col("__latest.v"))
        .drop(marker, "__ctl", "__latest")
    )
