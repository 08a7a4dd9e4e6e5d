"""Level-jump alerts with a held baseline.

Per sensor, in arrival order: the first reading sets the baseline and
never alerts; a later reading alerts when it differs from the baseline by
at least the threshold, and an alerting reading does not move the
baseline, so a lasting shift keeps alerting until a reading comes back
near the last accepted level. Comparing with the previous reading
(``lag``) gives different answers, so this is a genuine sequential fold.

The fold is not associative, but a stretch of readings acts on the
incoming baseline ``b`` in a simple way: the first reading within the
threshold of ``b`` is accepted, and from there on the path no longer
depends on ``b``. So a stretch maps ``b`` to its outgoing baseline by a
piecewise-constant function with at most one piece per level (usually a
handful), and ``b`` itself when
no reading comes near it. That gives three parallel steps, none of which
puts a whole sensor in one task:

1. per (sensor, bucket of ``seq``): the bucket's function as segments
   ``lo..hi -> out``, plus the outgoing baseline for a sensor's very
   first bucket (where the first reading sets the baseline);
2. per sensor: chain the bucket functions in order (a few rows per
   bucket) to get each bucket's incoming baseline;
3. per (sensor, bucket): replay the fold from that baseline and emit the
   alerts.

Steps 1 and 3 stream sorted Arrow batches through ``mapInPandas`` and
carry one group's state at a time.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, _BUCKET, add_bucket, bucket_width, default_min_buckets

ALERT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("baseline", T.IntegerType()),
])

_SEGMENTS = T.ArrayType(T.StructType([
    T.StructField("lo", T.LongType()),
    T.StructField("hi", T.LongType()),
    T.StructField("out", T.LongType()),
]))


def _groups(pdf: pd.DataFrame, cols: list[str]) -> Iterator[tuple[int, int]]:
    """Start and end positions of runs of equal ``cols`` in a sorted batch."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    if n:
        change[0] = True
    for c in cols:
        v = pdf[c].to_numpy(dtype=object)
        change[1:] |= v[1:] != v[:-1]
    starts = np.flatnonzero(change)
    return zip(starts, np.append(starts[1:], n))


class _Stairs:
    """Levels met so far, from the end of a stretch back, that are nearer than all others on one side of them."""

    def __init__(self):
        self.levels: list[int] = []
        self.places: list[int] = []

    def add(self, level: int, place: int) -> None:
        while self.levels and self.levels[-1] >= level:
            self.levels.pop()
            self.places.pop()
        self.levels.append(level)
        self.places.append(place)

    def nearest_below(self, limit: int, otherwise: int) -> int:
        at = bisect_left(self.levels, limit) - 1
        return self.places[at] if at >= 0 else otherwise


def outgoing_baselines(levels: list[int], threshold: int) -> list[int]:
    """For each reading, the baseline at the end of the stretch if that reading becomes the baseline.

    That is what the next reading within the threshold leads to. Going
    backwards, levels are kept by cells as wide as the threshold: all levels
    of a reading's own cell are near enough, and those of the two cells
    beside it on one side of a limit.
    """
    out, none = list(levels), len(levels)
    own: dict[int, int] = {}
    # Negated levels turn "above" into "below".
    rising: defaultdict[int, _Stairs] = defaultdict(_Stairs)
    falling: defaultdict[int, _Stairs] = defaultdict(_Stairs)
    for place in range(none - 1, -1, -1) if threshold > 0 else ():
        level = levels[place]
        cell = level // threshold
        following = min(
            own.get(cell, none),
            rising[cell + 1].nearest_below(level + threshold, none),
            falling[cell - 1].nearest_below(threshold - level, none),
        )
        if following < none:
            out[place] = out[following]
        own[cell] = place
        rising[cell].add(level, place)
        falling[cell].add(-level, place)
    return out


def bucket_function(levels: list[int], threshold: int) -> tuple[list[tuple[int, int, int]], int]:
    """The bucket's map from incoming to outgoing baseline.

    Returns segments ``(lo, hi, out)`` in order: an incoming baseline ``b``
    with ``lo <= b <= hi`` leaves as ``out``; any other ``b`` leaves
    unchanged. The second value is the outgoing baseline when the bucket
    starts the sensor (its first reading sets the baseline).
    """
    outgoing = outgoing_baselines(levels, threshold)
    starts, ends = [], []  # the levels covered so far, as ranges apart from each other
    segments: list[tuple[int, int, int]] = []
    first = {level: place for place, level in reversed(list(enumerate(levels)))} if threshold > 0 else {}
    for level, place in sorted(first.items(), key=itemgetter(1)):
        lo, hi = level - threshold + 1, level + threshold - 1
        left, right = bisect_left(ends, lo - 1), bisect_right(starts, hi + 1)
        at = lo
        for a, b in zip(starts[left:right], ends[left:right]):
            if at < a:
                segments.append((at, min(a - 1, hi), outgoing[place]))
            at = max(at, b + 1)
        if at <= hi:
            segments.append((at, hi, outgoing[place]))
        if left < right:
            lo, hi = min(lo, starts[left]), max(hi, ends[right - 1])
        starts[left:right], ends[left:right] = [lo], [hi]
    joined: list[tuple[int, int, int]] = []
    for lo, hi, out in sorted(segments):
        if joined and joined[-1][1] == lo - 1 and joined[-1][2] == out:
            lo = joined.pop()[0]
        joined.append((lo, hi, out))
    return joined, outgoing[0]


def apply_function(segments, start_out: int, incoming: int | None) -> int:
    if incoming is None:
        return start_out
    at = bisect_right(segments, incoming, key=itemgetter(0)) - 1
    return segments[at][2] if at >= 0 and incoming <= segments[at][1] else incoming


def fold_alerts(levels: list[int], incoming: int | None, threshold: int) -> list[tuple[int, int]]:
    """``(position, baseline)`` of each alerting reading, starting from ``incoming``."""
    base = incoming
    alerts = []
    for i, v in enumerate(levels):
        if base is None:
            base = v
        elif abs(v - base) >= threshold:
            alerts.append((i, base))
        else:
            base = v
    return alerts


def jump_alerts(
    readings: DataFrame,
    threshold: int = 10,
    key: str = "id",
    order: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_buckets: int | None = None,
    width: Sequence[float] | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Alert rows ``seq, id, ts, vc, baseline`` for readings with non-null ``vc``.

    ``readings`` needs ``seq, id, ts, vc``. With ``dedup`` copies (same
    ``seq``, identical rows) are dropped inside the (sensor, bucket)
    shuffle; otherwise they must already be removed.
    """
    base = (
        readings.select(order, key, "ts", "vc")
        .where(F.col("vc").isNotNull() & F.col(key).isNotNull())
        .withColumnRenamed(order, "seq")
        .withColumnRenamed(key, "id")
    )
    if min_buckets is None:
        min_buckets = default_min_buckets(base)
    if width is None:
        width = bucket_width(base, "seq", rows_per_bucket, min_buckets)
    part = ["id", _BUCKET]
    staged = add_bucket(base, "seq", width).repartition(*part)
    if dedup:
        staged = staged.dropDuplicates([*part, "seq"])

    summary_schema = T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField(_BUCKET, T.LongType()),
        T.StructField("segments", _SEGMENTS),
        T.StructField("start_out", T.LongType()),
    ])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: tuple | None = None
        levels: list[int] = []
        for pdf in batches:
            out = []
            ids = pdf["id"].to_numpy(dtype=object)
            buckets = pdf[_BUCKET].to_numpy()
            vcs = pdf["vc"].to_numpy(dtype=np.int64).tolist()
            for a, b in _groups(pdf, part):
                key_now = (ids[a], int(buckets[a]))
                chunk = vcs[a:b]
                if key_now == pending:
                    levels.extend(chunk)
                    continue
                if pending is not None:
                    out.append(_summary_row(pending, levels, threshold))
                pending, levels = key_now, chunk
            yield pd.DataFrame(out, columns=summary_schema.names)
        if pending is not None:
            yield pd.DataFrame([_summary_row(pending, levels, threshold)], columns=summary_schema.names)

    # All columns are passed on, so that both uses of the shuffled rows share one shuffle.
    summaries = staged.sortWithinPartitions(*part, "seq").mapInPandas(summarize, summary_schema)

    incoming_schema = T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField(_BUCKET, T.LongType()),
        T.StructField("incoming", T.LongType()),
    ])

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, baseline = None, None
        for pdf in batches:
            out = []
            for sid, bucket, segments, start_out in zip(pdf["id"], pdf[_BUCKET], pdf["segments"], pdf["start_out"]):
                if sid != current:
                    current, baseline = sid, None
                out.append((sid, int(bucket), baseline))
                segs = [(int(s["lo"]), int(s["hi"]), int(s["out"])) for s in segments]
                baseline = apply_function(segs, int(start_out), baseline)
            yield pd.DataFrame(out, columns=incoming_schema.names)

    incoming = summaries.repartition(F.col("id")).sortWithinPartitions("id", _BUCKET).mapInPandas(chain, incoming_schema)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: tuple | None = None
        state: int | None = None
        for pdf in batches:
            keep = np.zeros(len(pdf), dtype=bool)
            baselines = np.zeros(len(pdf), dtype=np.int64)
            ids = pdf["id"].to_numpy(dtype=object)
            buckets = pdf[_BUCKET].to_numpy()
            incoming = pdf["incoming"].to_numpy(dtype=object)
            vcs = pdf["vc"].to_numpy(dtype=np.int64).tolist()
            for a, b in _groups(pdf, part):
                key_now = (ids[a], int(buckets[a]))
                if key_now != pending:
                    pending = key_now
                    inc = incoming[a]
                    state = None if inc is None or pd.isna(inc) else int(inc)
                for i in range(a, b):
                    v = vcs[i]
                    if state is None:
                        state = v
                    elif abs(v - state) >= threshold:
                        keep[i] = True
                        baselines[i] = state
                    else:
                        state = v
            out = pdf.loc[keep, ["seq", "id", "ts", "vc"]].copy()
            out["baseline"] = baselines[keep].astype("int32")
            yield out

    # The row number puts each group in order and keeps it in one task, which
    # adaptive skew handling of the join would otherwise split.
    place = F.row_number().over(Window.partitionBy(*part).orderBy("seq")).alias("place")
    return (
        staged.join(incoming, on=part, how="left")
        .select("seq", "id", "ts", "vc", _BUCKET, "incoming", place)
        .mapInPandas(replay, ALERT_SCHEMA)
    )


def _summary_row(key: tuple, levels: list[int], threshold: int) -> tuple:
    segments, start_out = bucket_function(levels, threshold)
    return (key[0], key[1], [{"lo": lo, "hi": hi, "out": out} for lo, hi, out in segments], start_out)
