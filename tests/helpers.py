"""Small tables written as Parquet so jobs can read them like the real inputs."""

from __future__ import annotations

import os
import tempfile

from eventide.sources.tables import SCHEMAS


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="eventide-case-", dir="/tmp")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
