"""Time-window assignment and counting for event-time (millisecond) columns.

Windows are half-open ``[start, start + size)`` aligned to the epoch.
Sliding windows are assigned by arithmetic (one row per window holding
the row), which keeps the plan a plain projection plus ``explode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.eventtime import floor_start


def tumbling(df: DataFrame, time_ms: str, size_ms: int, start: str = "window_start_ms", end: str = "window_end_ms") -> DataFrame:
    ws = floor_start(F.col(time_ms), size_ms)
    return df.withColumn(start, ws).withColumn(end, F.col(start) + F.lit(size_ms))


def sliding(
    df: DataFrame,
    time_ms: str,
    size_ms: int,
    slide_ms: int,
    start: str = "window_start_ms",
    end: str = "window_end_ms",
) -> DataFrame:
    """One row per window ``[s, s + size)`` with ``s`` a multiple of ``slide`` in ``(t - size, t]``.

    Windows that reach beyond what a long holds are left out.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    last = F.try_subtract(F.col(time_ms), F.pmod(F.col(time_ms), F.lit(slide_ms).cast("long")))
    starts = F.array(*[F.try_subtract(last, F.lit(i * slide_ms).cast("long")) for i in range(size_ms // slide_ms)])
    assigned = df.withColumn(start, F.explode(starts))
    return assigned.withColumn(end, F.try_add(F.col(start), F.lit(size_ms).cast("long"))).where(F.col(end).isNotNull())
