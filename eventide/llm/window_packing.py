"""Packing documents into full training windows.

A window is filled by a combination of a few lengths. Which combinations
to use, and how often, is a non-negative least squares problem: together
they should use up the histogram of document lengths. What rounding leaves
over is cut to fill the gaps that remain, so no window needs padding.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import bound_batches, table
from eventide.llm.tokens import token_reader, vocabulary

WINDOW = 4096
# Lengths are rounded up to one of so many steps of a window.
STEPS = 64
# A task packs its documents in groups that are closed at so many ids or documents.
GROUP_IDS, GROUP_DOCS = 1 << 22, 1 << 16
ID_BYTES = 4

Piece = tuple[int, int, int, int, int]  # item, start in the item, length, window, offset in the window


@lru_cache(maxsize=4)
def combinations(steps: int) -> np.ndarray:
    """All ways to fill a window with at most three lengths, one a column: how often it holds each of 1 to ``steps``.

    One or two lengths may be repeated; three are taken once each.
    """
    ways: set[tuple[tuple[int, int], ...]] = set()
    for a in range(1, steps + 1):
        for times in range(1, steps // a + 1):
            rest = steps - a * times
            if not rest:
                ways.add(((a, times),))
            ways.update(((a, times), (b, rest // b)) for b in range(a + 1, rest + 1) if rest % b == 0)
        ways.update(((a, 1), (b, 1), (steps - a - b, 1)) for b in range(a + 1, steps - a) if steps - a - b > b)
    columns = np.zeros((steps, len(ways)))
    for i, way in enumerate(sorted(ways)):
        for length, times in way:
            columns[length - 1, i] = times
    return columns


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by adding one column at a time.

    The column that reduces the error fastest joins. If the best solution
    with it has negative parts, x moves towards it as far as it can and the
    columns that reach zero leave.
    """
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], dtype=bool)
    least_gain = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= least_gain:
            break
        used[best] = True
        while used.any():
            goal = np.zeros_like(x)
            goal[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (goal <= 1e-12)
            if not below.any():
                x = goal
                break
            x += np.min(x[below] / np.maximum(x[below] - goal[below], 1e-300)) * (goal - x)
            used &= x > 1e-12
            x[~used] = 0
    return x


def fill_windows(lengths: list[int], window: int = WINDOW, steps: int = STEPS) -> Iterator[Piece]:
    """Pieces that hold every item once, for items of 1 to ``window`` ids.

    All windows but the last few are full; the last are full at a power of two.
    """
    grain = -(-window // steps)
    shelves: list[list[int]] = [[] for _ in range(steps + 1)]
    for item, length in enumerate(lengths):
        shelves[-(-length // grain)].append(item)
    # Items of one step are mostly slack when rounded up; they serve to fill gaps.
    histogram = np.array([0, *map(len, shelves[2:])], dtype=float)
    ways = combinations(steps)
    weight = np.arange(1, steps + 1)  # an error in a length counts by its ids
    repeats = nonnegative_least_squares(ways * weight[:, None], histogram * weight)

    windows: list[list[int]] = []
    for way in np.flatnonzero(repeats >= 1):
        wanted = [(shelves[i + 1], int(ways[i, way])) for i in np.flatnonzero(ways[:, way])]
        for _ in range(int(repeats[way])):
            if any(len(shelf) < times for shelf, times in wanted):
                break
            windows.append([shelf.pop() for shelf, times in wanted for _ in range(times)])

    loose = sorted((lengths[i], i, 0) for shelf in shelves for i in shelf)
    gaps = [window - sum(lengths[i] for i in held) for held in windows]
    spare = sum(length for length, _, _ in loose) - sum(gaps)
    while spare < 0:  # too little is left to fill all gaps
        spare += window
        gaps.pop()
        for i in windows.pop():
            insort(loose, (lengths[i], i, 0))
    rooms = [*gaps, *[window] * (spare // window), *(1 << k for k in reversed(range(window.bit_length())) if spare % window >> k & 1)]
    for number, room in enumerate(rooms):
        offset = 0
        for item in windows[number] if number < len(windows) else ():
            yield item, 0, lengths[item], number, offset
            offset += lengths[item]
        while room:
            fits = bisect_right(loose, (room, len(lengths))) - 1
            length, item, start = loose.pop(max(fits, 0))
            taken = min(length, room)
            yield item, start, taken, number, offset
            if taken < length:
                insort(loose, (length - taken, item, start + taken))
            offset, room = offset + taken, room - taken


def pack_windows(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    window: int = WINDOW,
) -> DataFrame:
    """A row for each piece of a document: ``id_col, start, length, ids, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is the path of a vocabulary file; ``end_id`` follows each
    document. ``ids`` holds four little-endian bytes per id. Joined by
    ``start``, a document's pieces are its ids, ``doc_tokens`` in all. A
    sequence is filled from offset 0 without gaps and holds ``window`` ids,
    or another power of two.

    An empty or null text is the end id alone. Repeated rows and null ids
    are packed like any other; an empty table gives no rows. Other columns
    are ignored.

    Every task packs the documents that it reads, so nothing is shuffled.
    Full windows of long documents leave at once; the rests are held until
    a group of bounded size is complete.
    """
    bound_batches(docs.sparkSession)
    content = vocabulary(tokenizer)
    end = end_id.to_bytes(ID_BYTES, "little")
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    id_type = docs.schema[id_col].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = token_reader(content)
        sequence = TaskContext.get().partitionId() << 33
        types = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def table_of(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            columns = zip(*pieces) if pieces else [()] * len(names)
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield from pa.table(arrays, names=names).to_batches(max_chunksize=4096)

        def packed(rests: list[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            pieces, last = [], -1
            for item, start, length, number, offset in fill_windows([len(r[2]) // ID_BYTES for r in rests], window):
                name, before, ids, total = rests[item]
                own = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                pieces.append((name, before + start, length, own, total, sequence + number, offset))
                last = max(last, number)
            sequence += last + 1
            yield from table_of(pieces)

        rests: list[tuple] = []
        held = 0
        for batch in batches:
            types[0] = batch.schema.types[0]
            full: list[tuple] = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = read(text.as_py() or "") + end
                total = len(ids) // ID_BYTES
                whole = total - total % window
                for start in range(0, whole, window):
                    own = ids[start * ID_BYTES : (start + window) * ID_BYTES]
                    full.append((name, start, window, own, total, sequence, 0))
                    sequence += 1
                    if len(full) == 1024:
                        yield from table_of(full)
                        full = []
                if whole < total:
                    rests.append((name, whole, ids[whole * ID_BYTES :], total))
                    held += total - whole
                if held >= GROUP_IDS or len(rests) >= GROUP_DOCS:
                    yield from packed(rests)
                    rests, held = [], 0
            yield from table_of(full)
        if rests:
            yield from packed(rests)

    given = f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(id_col, text_col).mapInArrow(rows, given)


def packed_windows(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in full training windows, with a checksum of its ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_windows(table(spark, data_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
