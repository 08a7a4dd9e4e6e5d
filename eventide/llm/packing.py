"""Packing documents into training sequences of fixed length.

Documents go, longest first, into the open sequence that they fill best.
A sequence remembers as bitmaps which sources have used up their places in
it and which clusters of duplicates it holds a member of. The search goes
on from the tightest fit to the next until no bit conflicts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import bound_batches, table

# About 2,000 subword tokens.
CAPACITY = 8192
PER_SOURCE = 2
# Pieces that one search puts into sequences, about; another search never sees them.
GROUP_PIECES = 4096


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[tuple[int, int]]:
    """The sequence of each item and the offset in it, for items that are sorted from long to short."""
    shared = [c for c, n in Counter(clusters).items() if n > 1]
    bit = {("source", s): 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    bit |= {("cluster", c): 1 << i for i, c in enumerate(shared, len(bit))}
    order: list[tuple[int, int]] = []  # room left and sequence, ascending
    taken: list[int] = []
    held: list[Counter] = []
    places = []
    for length, source, cluster in zip(lengths, sources, clusters):
        own, copies = bit["source", source], bit.get(("cluster", cluster), 0)
        at = bisect_left(order, (length, -1))
        while at < len(order) and taken[order[at][1]] & (own | copies):
            at += 1
        if at < len(order):
            room, chosen = order.pop(at)
        else:
            room, chosen = capacity, len(taken)
            taken.append(0)
            held.append(Counter())
        places.append((chosen, capacity - room))
        held[chosen][source] += 1
        taken[chosen] |= copies | (own if held[chosen][source] >= per_source else 0)
        if room > length:
            insort(order, (room - length, chosen))
    return places


def pieces(docs: DataFrame, id_col: str, text_col: str, source_col: str, cluster: Column, capacity: int) -> DataFrame:
    """Texts cut into pieces of ``capacity`` characters, with the rest of each as its last piece."""

    @F.pandas_udf("array<struct<piece:int,start:int,length:int,text:string>>")
    def cut(texts: pd.Series) -> pd.Series:
        def own(text: str) -> list[tuple]:
            parts = (text[i : i + capacity] for i in range(0, max(1, len(text)), capacity))
            return [(n, n * capacity, len(part), part) for n, part in enumerate(parts)]

        return texts.map(own)

    return docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
        F.explode(cut(F.coalesce(F.col(text_col), F.lit("")))).alias("p"),
    ).select("id", "source", "cluster", "p.*")


def pack(
    docs: DataFrame,
    cluster: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    capacity: int = CAPACITY,
    per_source: int = PER_SOURCE,
    group_pieces: int = GROUP_PIECES,
    with_text: bool = True,
) -> DataFrame:
    """A row for each piece of a text: ``sequence, offset, id_col, piece, start, length`` and ``text`` if wanted.

    A sequence holds at most ``capacity`` characters, ``per_source`` pieces
    of one source and one piece of each ``cluster``. Joined by ``piece``,
    the pieces of a document are its text. An empty or null text is one
    piece of length 0. Null sources are one source; a null cluster
    conflicts with nothing. Repeated rows are packed one by one.

    Every task packs the pieces that it reads, in groups of bounded size, so
    neighbours come together and nothing is shuffled. A group leaves at most
    a few sequences half empty.
    """
    bound_batches(docs.sparkSession)
    columns = ["id", "source", "cluster", "piece", "start", "length", *["text"] * with_text]
    cut = pieces(docs, id_col, text_col, source_col, cluster, capacity).select(*columns)
    id_type = docs.schema[id_col].dataType.simpleString()
    given = f"`{id_col}` {id_type}, piece int, start int, length int" + ", text string" * with_text

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, found in enumerate(_groups(batches, group_pieces)):
            items = found.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending")])
            clusters = [c if c is not None else (i,) for i, c in enumerate(items["cluster"].to_pylist())]
            places = best_fit(items["length"].to_pylist(), items["source"].to_pylist(), clusters, capacity, per_source)
            out = pa.table({
                "sequence": pa.array([f"{task}-{number}-{p[0]}" for p in places], pa.string()),
                "offset": pa.array([p[1] for p in places], pa.int32()),
                id_col: items["id"],
                **{c: items[c] for c in columns[3:]},
            })
            yield from out.to_batches()

    return cut.mapInArrow(rows, f"sequence string, offset int, {given}")


def _groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows in tables of ``size``, the last one smaller."""
    held: list[pa.RecordBatch] = []
    room = size
    for batch in batches:
        while batch.num_rows >= room:
            yield pa.Table.from_batches([*held, batch.slice(0, room)])
            held, batch, room = [], batch.slice(room), size
        if batch.num_rows:
            held.append(batch)
            room -= batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def same_text(text_col: str = "text") -> Column:
    """The cluster of texts that differ at most in case and white space."""
    return F.xxhash64(F.regexp_replace(F.lower(text_col), r"\s+", " "))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences that hold no text twice."""
    return pack(table(spark, data_dir, "documents"), same_text(), with_text=False)
