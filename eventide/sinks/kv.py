"""Key-value store upserts where the last write per key wins.

Each micro-batch (or batch) is first reduced to one row per key, the one
with the greatest order value, so the store sees one write per key per
batch and the result does not depend on row order inside the batch.
Writes go through one client per task, created when the task starts and
closed when it ends, even on failure. Batches are applied in order, so
replaying a batch after a restart converges to the same store.

A client is any object with ``set(key, value)`` and ``close()``; an
optional ``set_many(pairs)`` is used when present (pipelining).
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    return df.groupBy(key).agg(F.max_by(F.col(value), F.col(order)).alias(value))


def upsert_latest(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    client_factory: Callable[[], object],
    batch_size: int = 500,
) -> None:
    """Write the latest ``value`` per ``key`` (by ``order``) to the store."""
    latest = latest_per_key(df, key, value, order)

    def write_partition(rows) -> None:
        client = client_factory()
        try:
            pending = []
            for row in rows:
                pending.append((row[key], row[value]))
                if len(pending) >= batch_size:
                    _flush(client, pending)
                    pending = []
            _flush(client, pending)
        finally:
            client.close()

    latest.foreachPartition(write_partition)


class FileStore:
    """A client that keeps its writes in a new file of JSON lines in ``folder``, which all executors share."""

    def __init__(self, folder: str):
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        self.file = system.open_output_stream(f"{path}/{uuid.uuid4().hex}.json")

    def set(self, key: str, value: str) -> None:
        line = json.dumps({"key": key, "value": value, "written": time.time_ns()})
        self.file.write(line.encode() + b"\n")

    def close(self) -> None:
        self.file.close()


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """``key, value`` of a ``FileStore`` folder; the last write of a key wins, and a store never written to is empty."""
    schema = "key string, value string, written long"
    # Without any row to write there was no task, and so no folder yet.
    spark.createDataFrame([], schema).write.mode("append").json(folder)
    writes = spark.read.schema(schema).json(folder)
    return writes.groupBy("key").agg(F.max_by("value", "written").alias("value"))


def _flush(client, pairs) -> None:
    if not pairs:
        return
    if hasattr(client, "set_many"):
        client.set_many(pairs)
    else:
        for k, v in pairs:
            client.set(k, v)


def kv_batch_writer(key: str, value: str, order: str, client_factory: Callable[[], object]):
    """A ``foreachBatch`` function applying each micro-batch with ``upsert_latest``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, key, value, order, client_factory)

    return write
