"""Redelivery handling.

Feeds deliver some records more than once; copies share ``seq`` and are
identical, so any one copy can stand for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key`` value.

    The shuffle is on ``seq``, which is spread evenly, so a user or sensor
    holding a large share of the rows does not land in one task; the
    aggregates that follow combine partial results per key before their
    own (small) shuffle.
    """
    return df.dropDuplicates([key])
