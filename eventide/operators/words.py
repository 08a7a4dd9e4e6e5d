"""Word pieces of text lines and their counts.

A line's words are its pieces between single spaces (see
``functions.parsing.java_split``); case, punctuation, tabs and Unicode
form stay inside the pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import java_split


def tokenize(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece: ``*keep, pos, word`` (``pos`` 0-based within the line)."""
    return df.select(*keep, F.posexplode(java_split(F.col(value))).alias("pos", "word"))


def word_counts(words: DataFrame) -> DataFrame:
    """``word, count`` over all pieces; partial counts are combined before the shuffle."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
