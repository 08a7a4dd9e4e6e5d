"""Typed readers for the workload's raw tables.

Every table is read with a declared schema, never an inferred one, so a
stream and a batch read of the same folder agree on types. Batch reads go
through ``spark.read.parquet`` so Catalyst can prune columns and push
filters into the scan; stream reads use the same schema on the table's
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "click_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]),
    "click_messages": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]),
    "rule_updates": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("rule", T.StringType()),
        T.StructField("sent_ts", T.TimestampType()),
    ]),
    "cart_actions": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
    ]),
    "sensor_placements": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("from_ts", T.LongType()),
    ]),
    "sensor_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "sensor_csv": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table, stored either as a folder of part files or as a single file.

    A file source needs a folder: a table folder is streamed as is; a
    single-file table is streamed from its parent folder with a glob filter
    that admits only that file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
