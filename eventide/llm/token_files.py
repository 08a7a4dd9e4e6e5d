"""Token counts of documents in flat files of token ids.

Such files hold nothing but numbers of fixed width; a reserved id ends
each document and no index says where. Blocks of the files are scanned for
that id independently, and a running scan over small block summaries
stitches the documents that cross block borders.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import written

BLOCK_TOKENS = 1 << 20


def document_token_counts(
    files: DataFrame, end_id: int = 0, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """``path, document, start, n_tokens, ended`` for every document in ``files``.

    ``files`` has ``path`` (a path or URI that Arrow can open on every
    executor) and ``bytes``, the file's size. ``document`` and ``start``
    count from 0 within a file; ``n_tokens`` leaves out the end id. Tokens
    after the last end id are a document that has not ``ended``. Two end ids
    in a row enclose an empty document. Files that are listed twice count
    once; null and empty ones have no documents; a last incomplete number is
    left out.
    """
    width = np.dtype(token_type).itemsize
    sized = (
        files.dropna(subset=["path", "bytes"])
        .groupBy("path")
        .agg(F.floor(F.max("bytes") / width).alias("total"))
        .where("total > 0")
    )
    blocks = sized.select(
        "path", "total", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / block_tokens))).alias("block")
    )

    @F.pandas_udf("array<bigint>")
    def ends(paths: pd.Series, numbers: pd.Series, totals: pd.Series) -> pd.Series:
        """Positions of the end id in each block."""

        def own(path: str, number: int, total: int) -> np.ndarray:
            first = number * block_tokens
            system, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
            with system.open_input_file(name) as file:
                data = file.read_at(min(block_tokens, total - first) * width, first * width)
            return first + np.flatnonzero(np.frombuffer(data, dtype=token_type) == end_id)

        return pd.Series([own(*block) for block in zip(paths, numbers, totals)])

    # Reading is spread over all tasks, whichever file a block belongs to.
    found = written(
        blocks.repartition(F.xxhash64("path", "block")).withColumn("ends", ends("path", "block", "total")), "token-blocks"
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"),
    )
    starts = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    complete = (
        found.join(carried, ["path", "block"])
        .select("path", "documents", F.posexplode(F.arrays_zip(F.slice(starts, F.lit(1), F.size("ends")).alias("start"), F.col("ends").alias("end"))))
        .select("path", (F.col("documents") + F.col("pos")).alias("document"), "col.start", (F.col("col.end") - F.col("col.start")).alias("n_tokens"), F.lit(True).alias("ended"))
    )
    rest = (
        found.groupBy("path", "total")
        .agg(F.sum(F.size("ends")).alias("document"), (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("start"))
        .where("start < total")
        .select("path", "document", "start", (F.col("total") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    )
    return complete.union(rest)
