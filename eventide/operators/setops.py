"""Merging streams: origin-tagged union and the two-type co-map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tagged_union(left: DataFrame, right: DataFrame, left_tag: str, right_tag: str, tag: str = "source") -> DataFrame:
    """Union by column name, keeping duplicates, with each row's origin in ``tag``."""
    return left.withColumn(tag, F.lit(left_tag)).unionByName(right.withColumn(tag, F.lit(right_tag)))


def comap(numbers: DataFrame, number: Column, texts: DataFrame, text: Column) -> DataFrame:
    """Merge an integer stream and a string stream into ``(n, s)`` rows.

    A number becomes ``(n, '')`` and a text ``(0, s)``; the fillers are
    values, not nulls.
    """
    left = numbers.select(number.cast("int").alias("n"), F.lit("").alias("s"))
    right = texts.select(F.lit(0).alias("n"), text.cast("string").alias("s"))
    return left.unionByName(right)
