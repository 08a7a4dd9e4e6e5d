"""Bounded training samples and the rows kept out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12


def hash_fold(id_col: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, label, text`` of at most ``per_label`` whole documents for each label.

    The choice follows a hash of the id and is the same for the same rows.
    Rows with a null id, label or text are left out. The hashes fall into
    ranges of equal width; only as many of the first ranges as are needed
    are put in order. Only the chosen ids, whose number is bounded, are sent
    to all tasks that read the texts.
    """
    known = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        .dropna()
        .distinct()
        .withColumn("range", F.shiftright(F.xxhash64("id"), 64 - RANGE_BITS))
    )
    before = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    needed = (
        known.groupBy("label", "range")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .where(F.col("before") < per_label)
    )
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (
        known.join(needed, ["label", "range"])
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_label)
        .select("id", "label")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    return texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
