"""Window firings under allowed lateness.

A window fires once when the watermark passes its end (or at end of
input) with its on-time rows, and again for every row that arrives late
but within the allowed lateness, each time with the total so far. Given
rows already routed (``route`` of ``operators.eventtime.lateness_route``),
the firings are a count per window plus a numbering of its late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def window_firings(routed: DataFrame) -> DataFrame:
    """Every firing of each sensor window: ``id, window_start_ms, window_end_ms, firing, readings``.

    A window with on-time rows fires once with their count (when the
    watermark passes its end, or at end of input); each row arriving within
    the allowed lateness fires it again with the total so far.
    """
    keys = ["id", "window_start_ms", "window_end_ms"]
    ontime = routed.where(F.col("route") == "ontime").groupBy(*keys).agg(F.count(F.lit(1)).alias("n_ontime"))
    refires = routed.where(F.col("route") == "refire").select(*keys, "seq")
    refires = refires.withColumn("j", F.row_number().over(Window.partitionBy(*keys).orderBy("seq")))
    later = refires.join(ontime, on=keys, how="left").fillna(0, subset=["n_ontime"])
    later = later.select(
        *keys,
        (F.col("j") + F.when(F.col("n_ontime") > 0, F.lit(1)).otherwise(F.lit(0))).cast("int").alias("firing"),
        (F.col("n_ontime") + F.col("j")).cast("bigint").alias("readings"),
    )
    first = ontime.select(*keys, F.lit(1).alias("firing"), F.col("n_ontime").cast("bigint").alias("readings"))
    return first.unionByName(later)
