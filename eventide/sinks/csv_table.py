"""Appending rows to a declared headerless CSV table.

Rows are checked against the table's declared schema (names, order and
types) before anything is written, so a job whose output drifted fails
instead of writing misaligned columns. Nulls are written as empty fields
and read back as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Surrounding white space belongs to a value, and a quoted value may hold line breaks.
AS_IS = {"header": False, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class SchemaMismatch(ValueError):
    pass


def check_schema(df: DataFrame, schema: T.StructType) -> None:
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        raise SchemaMismatch(f"rows {got} do not fit the table schema {want}")


def append_csv(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append ``df`` as headerless CSV files under ``path`` after checking it against ``schema``."""
    check_schema(df, schema)
    df.write.mode("append").options(**AS_IS, nullValue="").csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV table with its declared schema; empty fields read as null."""
    return spark.read.schema(schema).options(**AS_IS, multiLine=True, mode="FAILFAST").csv(path)


def start_csv_append(stream: DataFrame, path: str, checkpoint: str, schema: T.StructType, available_now: bool = False):
    """Append a stream to a headerless CSV table; the schema is checked before the query starts.

    The file sink commits each micro-batch's files in its metadata log, so
    readers of ``path`` through Spark never see partial batches and a
    restart from ``checkpoint`` neither loses nor repeats rows.
    """
    check_schema(stream, schema)
    writer = (
        stream.writeStream.format("csv")
        .options(**AS_IS, nullValue="")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path)
