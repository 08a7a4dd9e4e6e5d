"""Event time, watermarks and late-data routing for batch replays.

A stream's watermark at a row is derived from the greatest event time
among the rows that arrived before it (by ``seq``), over all keys. The
batch forms here compute that value exactly for every row with the
bucketed prefix scan, so a replay of a stored table reproduces what a
row-at-a-time stream would have decided, independent of micro-batch
boundaries and partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, exclusive_running_max, prefix_scan, running_max

ONTIME = "ontime"
REFIRE = "refire"
SIDE = "side"


def floor_start(t_ms: Column, size_ms: int) -> Column:
    """Start of the aligned window of ``size_ms`` holding ``t_ms``; floors below zero too.

    Null where the window's start or end is beyond what a long holds, so
    that one extreme time fails no job. Such a time belongs to no window.
    """
    size = F.lit(size_ms).cast("long")
    start = F.try_subtract(t_ms, F.pmod(t_ms, size))
    return F.when(F.try_add(start, size).isNotNull(), start)


def seconds_to_ms(ts_s: Column) -> Column:
    """Milliseconds of a time in seconds; null beyond what a long holds, so that one extreme row fails no job."""
    return F.try_multiply(ts_s, F.lit(1000).cast("long"))


def with_max_before(
    df: DataFrame,
    time_ms: Column | str,
    out: str = "max_before",
    order: str = "seq",
    dedup: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: the greatest event time among rows with a smaller ``order`` (null for the first)."""
    return exclusive_running_max(df, order, time_ms, out, dedup=dedup, rows_per_bucket=rows_per_bucket)


def watermark(max_before: Column, delay_ms: int) -> Column:
    """The watermark a row sees: greatest earlier event time minus the delay, minus 1 ms."""
    return F.try_subtract(max_before, F.lit(delay_ms + 1).cast("long"))


def with_combined_watermark(
    rows: DataFrame,
    sources: Sequence[str],
    time_ms: str,
    order: str = "seq",
    newest: Mapping[str, int | None] | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Add ``watermark_ms``: the least watermark of all ``sources``, null until each has had a row.

    ``rows`` names the source of each row in ``source``. ``newest`` holds the
    greatest time of each source in rows before these.
    """
    names = {source: f"__newest_{i}" for i, source in enumerate(sources)}
    own = [running_max(out, F.when(F.col("source") == source, F.col(time_ms))) for source, out in names.items()]
    scanned = prefix_scan(rows, order, own, inclusive=False, dedup=dedup)
    tops = [F.greatest(out, F.lit((newest or {}).get(source)).cast("long")) for source, out in names.items()]
    known = reduce(and_, (top.isNotNull() for top in tops))
    least = F.least(*tops) if len(tops) > 1 else tops[0]
    return scanned.withColumn("watermark_ms", F.when(known, watermark(least, 0))).drop(*names.values())


def lateness_route(max_before: Column, window_end: Column, delay_ms: int, lateness_ms: int = 0) -> Column:
    """Where a row goes once its window's end is known.

    ``ontime`` while the greatest earlier event time is below end + delay;
    ``refire`` while it is below end + delay + allowed lateness (the window
    already fired and fires again with this row); otherwise ``side``. Null
    for a row without a window.
    """
    fired = max_before >= F.try_add(window_end, F.lit(delay_ms).cast("long"))
    expired = max_before >= F.try_add(window_end, F.lit(delay_ms + lateness_ms).cast("long"))
    return F.when(
        window_end.isNotNull(), F.when(expired, F.lit(SIDE)).when(fired, F.lit(REFIRE)).otherwise(F.lit(ONTIME))
    )
