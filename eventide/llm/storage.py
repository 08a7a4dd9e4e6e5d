"""Reading the input tables and cutting lineage between costly steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers at most ``rows`` rows at a time, since a single text can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the files, so a lost executor costs its own tasks and
    not the steps before. The files stay there for as long as the cluster
    keeps that folder, because the returned frame is lazy.

    Spark judges the result by its compressed files and does not see how
    many rows ``explode`` makes of it. Where both sides of a join grow with
    the input, ``hint("merge")`` keeps Spark from collecting one of them on
    the driver to broadcast it.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
