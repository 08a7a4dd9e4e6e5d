"""Exact top-k search by integer inner product.

A score is the sum of the products over a few segments of the vectors, so
each segment gives a list of partial scores. Three phases find the best k
without ranking every candidate: the heads of the lists give a safe
cutoff; every entry that reaches the cutoff's even share in some list is
collected, for a total that reaches the cutoff must reach the share
somewhere; and the totals that are still open are computed in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.storage import table, written
from eventide.llm.vectors import matrix, usable

SEGMENTS = 4
# A task holds so many candidates, and as many queries at most pass by them.
SHARD_ROWS = 16384
QUERY_ROWS = 128
LONG = np.iinfo(np.int64)


def _integers(column: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of each component: doubles if all sums of products stay exact, else Python integers."""
    values = np.floor(scale * matrix(column))
    if values.size and np.abs(values).max() ** 2 * values.shape[1] >= 2**53:
        return np.array([[int(x) for x in row] for row in values], dtype=object)
    return values


def _partial_scores(queries: np.ndarray, shard: np.ndarray, segments: int) -> list[np.ndarray]:
    """The scores of all pairs, by segment."""
    if queries.dtype != shard.dtype:
        queries, shard = (np.array([[int(x) for x in row] for row in m], dtype=object) for m in (queries, shard))
    columns = np.array_split(np.arange(shard.shape[1]), min(segments, shard.shape[1]))
    return [queries[:, c] @ shard[:, c].T for c in columns]


def _best(parts: list[np.ndarray], q: int, ids: np.ndarray, found: np.ndarray, k: int, cutoff: float) -> tuple:
    """The k entries of ``found`` with the highest full scores from ``cutoff`` on, smaller ids first among equals."""
    total = sum(p[q, found] for p in parts)
    total = np.clip(total, LONG.min, LONG.max) if total.dtype == object else total
    open_ = (total >= cutoff).astype(bool)
    found, total = found[open_], total[open_]
    order = np.lexsort((ids[found], -total))[:k]
    return found[order], total[order]


def _heads(parts: list[np.ndarray], ids: np.ndarray, own: np.ndarray, k: int, cutoffs: np.ndarray) -> Iterator:
    """First phase: the best full scores among the heads of the lists."""
    width = min(k + 1, len(ids))  # one may be the query itself
    heads = np.concatenate([np.argpartition(-p, width - 1, axis=1)[:, :width] for p in parts], axis=1)
    for q, head in enumerate(heads):
        head = np.unique(head)
        yield q, *_best(parts, q, ids, head[ids[head] != own[q]], k, -np.inf)


def _resolved(parts: list[np.ndarray], ids: np.ndarray, own: np.ndarray, k: int, cutoffs: np.ndarray) -> Iterator:
    """Second and third phase: entries with an even share of the cutoff in some list, and the full scores of these alone."""
    enough = own[:, None] != ids
    share = np.zeros(enough.shape, dtype=bool)
    for p in parts:
        share |= (p * len(parts) >= cutoffs[:, None]).astype(bool)
    enough &= share
    for q in np.flatnonzero(enough.any(axis=1)):
        yield q, *_best(parts, q, ids, np.flatnonzero(enough[q]), k, cutoffs[q])


def _scan(rows: DataFrame, phase: Callable, k: int, scale: int, segments: int) -> DataFrame:
    """Run a phase for every shard: its candidates come first, then all queries in batches."""

    def scores(queries: pa.Table, ids: np.ndarray, shard: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, queries.num_rows, QUERY_ROWS):
            part = queries.slice(start, QUERY_ROWS).combine_chunks()
            own = part["id"].to_numpy()
            parts = _partial_scores(_integers(part["vector"].combine_chunks(), scale), shard, segments)
            cutoffs = [-float("inf") if c is None else c for c in part["cutoff"].to_pylist()]
            out: list[tuple] = []
            for q, found, total in phase(parts, ids, own, k, np.array(cutoffs, dtype=parts[0].dtype)):
                out += [(own[q], ids[c], int(t)) for c, t in zip(found, total)]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*out)], names=["query_id", "vec_id", "score"]
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_key, waiting, ids, shard = None, [], None, None
        for batch in batches:
            now = pa.Table.from_batches([batch])
            keys = np.column_stack([now[c].to_numpy(zero_copy_only=False) for c in ("length", "shard", "is_query")])
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(starts[:-1] if len(keys) else [], starts[1:]):
                part, key, is_query = now.slice(start, end - start), tuple(keys[start, :2]), keys[start, 2]
                if key != shard_key:
                    shard_key, waiting, ids, shard = key, [], None, None
                if not is_query:
                    waiting.append(part)
                elif waiting or shard is not None:
                    if waiting:
                        held = pa.concat_tables(waiting)
                        ids, shard = held["id"].to_numpy(), _integers(held["vector"].combine_chunks(), scale)
                        waiting = []
                    yield from scores(part, ids, shard)

    return rows.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")


def exact_top_k(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    segments: int = SEGMENTS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each row that meets ``is_query``.

    Components are turned into floor(``scale`` * x) and scores are their
    inner products, cut to the range of a long. Equal scores are ranked by
    the smaller id. A query with fewer than ``k`` candidates gets them all.

    Vectors that are null, empty or hold null or non-finite components, and
    rows with a null id, take no part. Only vectors of one length are
    compared. Repeated rows are one row. Other columns are ignored.

    Candidates and queries are dealt to blocks of bounded size, and each two
    blocks meet in a task, so no task grows with the table.
    """
    valid = written(
        vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.expr(is_query).alias("q"))
        .dropDuplicates(["id"]),
        "vectors",
    )
    sizes = valid.agg(F.count("*").alias("rows"), F.count_if("q").alias("queries")).first()
    shards, lanes = (max(1, -(-n // shard_rows)) for n in sizes)

    def dealt_to(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    candidates = valid.select(
        F.size("vector").alias("length"),
        (dealt_to(shards) * lanes).alias("first"),
        every(lanes).alias("lane"),
        F.lit(False).alias("is_query"),
        "id",
        "vector",
        F.lit(None).cast("bigint").alias("cutoff"),
    ).select("length", (F.col("first") + F.col("lane")).alias("shard"), "is_query", "id", "vector", "cutoff")

    def scan(queries: DataFrame, phase: Callable) -> DataFrame:
        visits = queries.select(
            F.size("vector").alias("length"),
            every(shards).alias("first"),
            dealt_to(lanes).alias("lane"),
            F.lit(True).alias("is_query"),
            "id",
            "vector",
            "cutoff",
        ).select("length", (F.col("first") * lanes + F.col("lane")).alias("shard"), "is_query", "id", "vector", "cutoff")
        dealt = candidates.union(visits).repartition("length", "shard")
        return _scan(dealt.sortWithinPartitions("length", "shard", "is_query"), phase, k, scale, segments)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    queries = valid.where("q").select("id", "vector")
    heads = scan(queries.withColumn("cutoff", F.lit(None).cast("bigint")), _heads)
    cutoffs = (
        heads.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") == k)
        .select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    )
    return (
        scan(queries.join(cutoffs, "id", "left"), _resolved)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return exact_top_k(table(spark, data_dir, "embeddings"), is_query="vec_id % 50 = 0")
