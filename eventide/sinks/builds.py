"""Tables that are built anew as a whole, each time into a folder of their own.

Readers take the last complete build. So a build that broke off does no
harm, building again adds nothing, and late input corrects what it changes.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_build(base: str, tables: Mapping[str, DataFrame]) -> None:
    """Write ``tables`` in turn; the build is complete once the last one is."""
    build = f"{base.rstrip('/')}/build-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, rows in tables.items():
        rows.write.parquet(f"{build}/{name}")


def latest_build(spark: SparkSession, base: str, last: str) -> str:
    """The folder of the latest build under ``base`` whose table ``last`` is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = path(f"{base.rstrip('/')}/build-*/{last}/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max(str(status.getPath().getParent().getParent()) for status in found)


def built_table(rows: DataFrame, base: str, name: str) -> DataFrame:
    """``rows`` written as a build of the one table ``name`` and read back."""
    write_build(base, {name: rows})
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(f"{latest_build(spark, base, name)}/{name}")
