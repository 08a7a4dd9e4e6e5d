"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes form a hash that
close vectors are likely to share. Several independent tables of such
hashes propose candidates; every candidate's cosine is then computed
exactly, so no reported link is wrong and few are missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.groups import whole_groups
from eventide.llm.storage import table, written
from eventide.llm.vectors import matrix, usable

# A hash has so many bits at least, and more in large tables, so that unlike vectors seldom share a bucket.
BITS = 16
UNLIKE_ROWS = 64
# Pairs at the threshold that no table of hashes proposes: this share of them at most.
MISSED = 0.0002
SEED = 7
# A bucket with more vectors than this is compared in pairs of blocks by several tasks.
BLOCK_ROWS = 4096
# Rows of a block that are compared with the whole block at a time.
STRIP_ROWS = 256


def hash_plan(rows: int, threshold: float) -> tuple[int, int]:
    """Bits of a hash, and tables of hashes, for so many vectors.

    Two vectors at an angle a share the sign for one hyperplane with
    probability 1 - a / pi. At cosine 0.98 a pair shares a 16-bit hash with
    probability 0.35, and one of 20 with 0.9998.
    """
    bits = min(62, max(BITS, math.ceil(math.log2(max(1, rows) / UNLIKE_ROWS))))
    shared = (1 - math.acos(min(1.0, threshold)) / math.pi) ** bits
    return bits, 1 if shared == 1 else math.ceil(math.log(MISSED) / math.log(1 - shared))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow for very large or small components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _sign_codes(vectors: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    """``vectors`` with one sign hash for each table in the array ``codes``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                if n not in planes:
                    planes[n] = np.random.default_rng([seed, n]).standard_normal((n, tables * bits))
                signs = (unit_rows(matrix(part.column("vector"))) @ planes[n] > 0).reshape(-1, tables, bits)
                codes = signs @ (1 << np.arange(bits))
                yield part.append_column("codes", pa.array(list(codes), pa.list_(pa.int64())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(rows, f"{schema}, codes array<bigint>")


class _Group:
    """Links among the vectors of one bucket, or between two blocks of a large one."""

    def __init__(self, rows: pa.Table, threshold: float):
        self.nodes = rows["node"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.codes = matrix(rows["codes"].combine_chunks())[:, : rows["hash_table"][0].as_py()]
        self.units = unit_rows(matrix(rows["vector"].combine_chunks()))
        self.block = rows["block"].to_numpy()
        self.across = rows["left"][0] != rows["right"][0]
        self.threshold = threshold

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, how many others link to it here and in no earlier table, and its group's smallest node."""
        counts, roots = np.zeros(len(self.nodes), dtype=np.int64), self.nodes.copy()
        for start in range(0, len(self.nodes), STRIP_ROWS):
            strip = slice(start, start + STRIP_ROWS)
            linked = self.units[strip] @ self.units.T >= self.threshold
            if self.across:
                linked &= self.block[strip, None] != self.block
            linked[np.arange(len(linked)), np.arange(start, start + len(linked))] = False
            if not linked.any():
                continue
            for row in np.flatnonzero(linked.any(axis=1)):
                joined = np.unique(np.append(roots[linked[row]], roots[start + row]))
                if len(joined) > 1:
                    roots[np.isin(roots, joined)] = joined[0]
            for code in self.codes.T:
                linked &= code[strip, None] != code
            counts[strip] += linked @ self.copies
        return counts, roots


def _verified(candidates: DataFrame, threshold: float) -> DataFrame:
    """Exact links within each group of ``candidates``, whose partitions hold whole groups in order."""
    keys = ["hash_table", "bucket", "left", "right"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, keys):
            if group.num_rows > 1:
                found = _Group(group, threshold)
                counts, roots = found.links()
                hit = (counts > 0) | (roots != found.nodes)
                if hit.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x[hit]) for x in (found.nodes, counts, roots)], names=["node", "links", "root"]
                    )

    return candidates.mapInArrow(rows, "node bigint, links bigint, root bigint")


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.98,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors link if their labels are equal and not null and their
    cosine is at least ``threshold``. ``n_links`` counts the other rows that
    a row links to, ``component_id`` is the smallest id reachable by links
    and ``kept`` marks the row that stands for its component.

    Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths or
    rows with a null id (whose component is null and which are kept).
    Equal vectors are compared as one, and repeated rows count as copies.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")
    )
    takes_part = (
        usable(F.col("vector"))
        & F.exists("vector", lambda x: x != 0)
        & F.col("label").isNotNull()
        & F.col("id").isNotNull()
    )
    valid = rows.where(takes_part)
    classes = valid.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    bits, tables = hash_plan(vectors.count(), threshold)
    signed = written(_sign_codes(classes, tables, bits, SEED), "vector-hashes")

    # A bucket holds what shares label, length and sign hash in one table.
    bucketed = signed.select("node", "label", F.size("vector").alias("n"), F.posexplode("codes")).select(
        "node", F.col("pos").alias("hash_table"), F.xxhash64("label", "n", "col").alias("bucket")
    )
    sizes = bucketed.groupBy("hash_table", "bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    spread = (
        bucketed.join(sizes, ["hash_table", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .select("node", "hash_table", "bucket", "block", "left", "right")
    )
    keys = ["hash_table", "bucket", "left", "right"]
    candidates = (
        spread.join(signed.select("node", "copies", "codes", "vector"), "node")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    found = written(
        _verified(candidates, threshold).groupBy("node", "root").agg(F.sum("links").alias("links")), "vector-links"
    )
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    result = (
        signed.select("node", "label", "vector", "copies")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(parts, "node", "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = valid.join(result, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~takes_part).select("id", F.lit(0).cast("bigint"), "id")
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link count and near-duplicate component of every embedding."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
