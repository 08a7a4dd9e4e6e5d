"""Keyed stateful stream operators on ``transformWithStateInPandas``.

Each processor keeps a small value per key in the state store (RocksDB),
sorts the rows a micro-batch brings for the key by ``seq`` and folds
them, so results do not depend on how the input is cut into
micro-batches and survive restarts from the checkpoint. They need
``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB
provider and are used with ``timeMode="None"`` unless noted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.operators.alerts import ALERT_SCHEMA
from eventide.operators.running_topk import merge_top
from eventide.operators.words import tokenize

CHANGELOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("vc_sum", T.LongType()),
])

RUNNING_COUNT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("visits", T.LongType()),
])


def _sorted(rows: Iterator[pd.DataFrame], order: str | list[str] = "seq") -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values(order, kind="stable")


class JumpAlertProcessor(StatefulProcessor):
    """Per sensor: the held baseline; emits alert rows ``seq, id, ts, vc, baseline``."""

    def __init__(self, threshold: int = 10):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.baseline = handle.getValueState("baseline", T.StructType([T.StructField("v", T.IntegerType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows)
        pdf = pdf[pdf["vc"].notna()]
        base = self.baseline.get()[0] if self.baseline.exists() else None
        out = []
        for seq, ts, vc in zip(pdf["seq"], pdf["ts"], pdf["vc"]):
            vc = int(vc)
            if base is None:
                base = vc
            elif abs(vc - base) >= self.threshold:
                out.append((int(seq), key[0], None if pd.isna(ts) else int(ts), vc, base))
            else:
                base = vc
        if base is not None:
            self.baseline.update((base,))
        yield pd.DataFrame(out, columns=[f.name for f in ALERT_SCHEMA.fields])

    def close(self) -> None:
        pass


class SumChangelogProcessor(StatefulProcessor):
    """Per key: running sum and row count; emits ``+I``/``-U``/``+U`` rows."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = T.StructType([T.StructField("s", T.LongType()), T.StructField("n", T.LongType())])
        self.acc = handle.getValueState("acc", schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows)
        s, n = self.acc.get() if self.acc.exists() else (0, 0)
        out = []
        for seq, vc in zip(pdf["seq"], pdf["vc"]):
            if pd.isna(vc):
                continue
            vc = int(vc)
            old, s, n = s, s + vc, n + 1
            if n == 1:
                out.append((int(seq), 1, "+I", key[0], s))
            elif vc != 0:
                out.append((int(seq), 0, "-U", key[0], old))
                out.append((int(seq), 1, "+U", key[0], s))
        self.acc.update((s, n))
        yield pd.DataFrame(out, columns=[f.name for f in CHANGELOG_SCHEMA.fields])

    def close(self) -> None:
        pass


class RunningCountProcessor(StatefulProcessor):
    """Per user: visits so far; emits ``seq, name, visits`` for every input row."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows)
        n = self.count.get()[0] if self.count.exists() else 0
        visits = list(range(n + 1, n + 1 + len(pdf)))
        self.count.update((n + len(pdf),))
        yield pd.DataFrame({"seq": pdf["seq"].astype("int64"), "name": key[0], "visits": visits})

    def close(self) -> None:
        pass


class RunningWordProcessor(RunningCountProcessor):
    """Per word: occurrences so far; emits ``seq, pos, word, count`` for every occurrence."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, ["seq", "pos"])
        before = self.count.get()[0] if self.count.exists() else 0
        self.count.update((before + len(pdf),))
        counts = range(before + 1, before + 1 + len(pdf))
        yield pd.DataFrame({"seq": pdf["seq"], "pos": pdf["pos"], "word": key[0], "count": counts})


class RunningSumProcessor(StatefulProcessor):
    """Per sensor: the sum of levels so far; emits ``seq, id, vc_sum`` for every reading with a level."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", T.StructType([T.StructField("s", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows)
        before = self.total.get()[0] if self.total.exists() else 0
        sums = before + pdf["vc"].astype("int64").cumsum()
        self.total.update((int(sums.iloc[-1]),))
        yield pd.DataFrame({"seq": pdf["seq"].astype("int64"), "id": key[0], "vc_sum": sums})

    def close(self) -> None:
        pass


TOP_USERS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("visits", T.LongType()),
])


class RunningTopUsersProcessor(StatefulProcessor):
    """Per URL: visits per user (map state) and the current top k (value state).

    Each micro-batch reads the counts of the users it touches once, folds
    its rows in ``seq`` order and writes each changed count back once;
    every input row emits the URL's top k after it.
    """

    def __init__(self, k: int = 3):
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.visits = handle.getMapState(
            "visits", T.StructType([T.StructField("name", T.StringType())]), T.StructType([T.StructField("n", T.LongType())])
        )
        entry = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
        self.top = handle.getValueState("top", T.StructType([T.StructField("entries", T.ArrayType(entry))]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows)
        names = pdf["name"].tolist()
        counts = {}
        for name in set(names):
            counts[name] = self.visits.getValue((name,))[0] if self.visits.containsKey((name,)) else 0
        top = sorted((-int(e["n"]), e["name"]) for e in self.top.get()[0]) if self.top.exists() else []
        out = []
        for seq, name in zip(pdf["seq"], names):
            counts[name] += 1
            top = merge_top(top, name, counts[name], self.k)
            out.extend((int(seq), key[0], r, n, -neg) for r, (neg, n) in enumerate(top, start=1))
        for name, n in counts.items():
            self.visits.updateValue((name,), (n,))
        self.top.update(([{"name": n, "n": -neg} for neg, n in top],))
        yield pd.DataFrame(out, columns=TOP_USERS_SCHEMA.names)

    def close(self) -> None:
        pass


def running_top_users_stream(clicks: DataFrame, k: int = 3) -> DataFrame:
    """After each click, the URL's top ``k`` users; copies must be removed upstream."""
    return clicks.select("seq", "url", "name").groupBy("url").transformWithStateInPandas(
        statefulProcessor=RunningTopUsersProcessor(k),
        outputStructType=TOP_USERS_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )


def jump_alerts_stream(readings: DataFrame, threshold: int = 10) -> DataFrame:
    return readings.groupBy("id").transformWithStateInPandas(
        statefulProcessor=JumpAlertProcessor(threshold),
        outputStructType=ALERT_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )


def sum_changelog_stream(readings: DataFrame) -> DataFrame:
    return readings.select("seq", "id", "vc").groupBy("id").transformWithStateInPandas(
        statefulProcessor=SumChangelogProcessor(),
        outputStructType=CHANGELOG_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )


def running_count_stream(clicks: DataFrame) -> DataFrame:
    """Running visit count per user; copies must be removed upstream (``dropDuplicates``)."""
    return clicks.select("seq", "name").groupBy("name").transformWithStateInPandas(
        statefulProcessor=RunningCountProcessor(),
        outputStructType=RUNNING_COUNT_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )


def running_sum_stream(readings: DataFrame) -> DataFrame:
    """After each reading, the sensor's sum of levels; copies must be removed upstream (``dropDuplicates``)."""
    known = readings.select("seq", "id", "vc").where("vc is not null")
    return known.groupBy("id").transformWithStateInPandas(
        statefulProcessor=RunningSumProcessor(),
        outputStructType="seq long, id string, vc_sum long",
        outputMode="Append",
        timeMode="None",
    )


def running_words_stream(lines: DataFrame) -> DataFrame:
    """For every word of a stream of lines (``seq, value``), the word's count so far."""
    return tokenize(lines, keep=("seq",)).groupBy("word").transformWithStateInPandas(
        statefulProcessor=RunningWordProcessor(),
        outputStructType="seq long, pos int, word string, count long",
        outputMode="Append",
        timeMode="None",
    )
