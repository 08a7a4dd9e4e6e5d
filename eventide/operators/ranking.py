"""Ranking and top-k within groups.

``rank_within`` gives dense 1..n positions without ties (``row_number``)
using a deterministic order. ``top_k_within`` keeps ranks up to ``k``;
Spark plans this as a window group limit, which keeps only the best ``k``
rows per group inside each task before the shuffle, so a group with many
candidates sends at most ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def top_k_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    return rank_within(df, groups, order, out).where(F.col(out) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    """Global top-k: a distributed take-ordered, then ranks over the ``k`` survivors."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(out, F.row_number().over(Window.orderBy(*order)))
