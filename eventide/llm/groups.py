"""Whole groups of rows inside a task, however Arrow batches cut them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal ``keys`` as one table.

    The partition must be sorted by the keys and hold each group whole, as
    after ``repartition(*keys).sortWithinPartitions(*keys)``. Only one
    batch and the group under way are held.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = pa.Table.from_batches([batch])
        values = np.column_stack([now[k].to_numpy() for k in keys])
        cuts = (np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(values)]):
            key = tuple(values[start])
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(now.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)
