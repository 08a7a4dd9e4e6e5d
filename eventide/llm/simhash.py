"""Near duplicates by 64-bit similarity fingerprints.

Documents whose fingerprints differ in at most two bits are linked. The
search maps a fingerprint to the bit counts of its 16 four-bit segments.
The Manhattan distance of two such count vectors is never above the
number of differing bits, so only fingerprints that lie close together in
the grid of count vectors are compared at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import bound_batches, table, written

SEED = 42
# Texts are hashed in blocks of about this many bytes, so one very long text needs little memory.
BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")


def _shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Hashes of all word shingles of a text, block by block."""
    start, carried, hashed = 0, [], False
    while start < len(text):
        cut = SPACE.search(text, start + BLOCK_BYTES)
        end = cut.end() if cut else len(text)
        words = carried + text[start:end].lower().split()
        start = end
        if len(words) >= width:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
            yield np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=np.uint64)
            hashed = True
        carried = words[len(words) - width + 1 :] if len(words) >= width else words
    if carried and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), SEED)], dtype=np.uint64)


def fingerprint(text: bytes | None, width: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half of the shingle hashes."""
    ones, total = np.zeros(64, dtype=np.int64), 0
    for hashes in _shingle_hashes(text or b"", width):
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id_col, fp`` for every row of ``docs``, fingerprints as signed 64-bit numbers.

    Only A-Z are lower-cased and words are split at ASCII white space. A
    text with fewer words than a shingle is one shingle; a text without
    words, or null, has fingerprint 0.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[id_col, "fp"])

    bound_batches(docs.sparkSession)
    narrow = docs.select(id_col, F.col(text_col).cast("binary"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return narrow.mapInArrow(rows, f"`{id_col}` {id_type}, fp bigint")


def _segment_counts(fp: Column) -> Column:
    """The bit counts of the 16 four-bit segments, each in its own four bits of one number."""
    lowest = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(fp, i).bitwiseAND(lowest) for i in (1, 2, 3)), fp.bitwiseAND(lowest))


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fp`` with at most ``max_distance`` (0 to 2) differing bits.

    Two fingerprints within two bits have count vectors within Manhattan
    distance two, so a grid cell exists that is at most one step away from
    both. Every fingerprint visits its own cell and the neighbouring ones;
    only cells that two fingerprints visit are looked at further. There
    the exact test is a shared value at most one bit away from both. At
    most 65 fingerprints share such a value, so a large group of similar
    documents gives links in proportion to its size, never all its pairs.
    The links span the same components as all pairs would.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    distinct = prints.select("fp").where("fp is not null").distinct()
    # Steps 1 to 16 add a bit to a segment, steps -1 to -16 take one away, step 0 stays.
    unit = "shiftleft(1L, 4 * (abs(step) - 1))"
    visits = (
        distinct.select("fp", _segment_counts(F.col("fp")).alias("counts"))
        .withColumn("step", F.explode(F.array(*map(F.lit, range(-16, 17)))))
        .withColumn("held", F.expr("shiftright(counts, 4 * (abs(step) - 1)) & 15"))
        .where("step = 0 or (step > 0 and held < 4) or (step < 0 and held > 0)")
        .select("fp", "step", F.expr(f"if(step = 0, counts, counts + sign(step)::int * {unit})").alias("cell"))
    )
    crowded = visits.groupBy("cell").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    near = (
        visits.join(crowded.select("cell").hint("merge"), "cell")
        .withColumn("bit", F.explode(F.expr("if(step = 0, array(-1), sequence(4 * abs(step) - 4, 4 * abs(step) - 1))")))
        .where("bit < 0 or (shiftrightunsigned(fp, bit) & 1) = if(step > 0, 0, 1)")
        .select("fp", F.expr("if(bit < 0, fp, fp ^ shiftleft(1L, bit))").alias("between"))
    )
    shared = near.groupBy("between").agg(F.collect_set("fp").alias("fps")).where("size(fps) > 1")
    # With a limit of one bit, the value between two fingerprints is one of them.
    centre = F.array_min("fps") if max_distance == 2 else F.col("between")
    return (
        shared.where(F.lit(max_distance == 2) | F.array_contains("fps", F.col("between")))
        .select(centre.alias("a"), F.explode("fps").alias("b"))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Null and empty texts share fingerprint 0 and are linked like
    any other. Repeated rows are all returned. Rows with a null id take
    part in the search and get the smallest id of their group, or null if
    the group has none. Other columns are ignored.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = prints.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    parts = connected_components(fingerprint_links(prints, max_distance)).select(
        F.col("node").alias("fp"), "component"
    )
    rooted = written(
        first.join(parts.hint("merge"), "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("root")),
        "fingerprint-groups",
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least.hint("merge"), "root").select("fp", "component_id")
    return prints.join(groups.hint("merge"), "fp").select(
        id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))
