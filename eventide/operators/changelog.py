"""Running sums as insert/update changelogs.

A grouped running sum is emitted the way a changelog-producing table
sink would emit it: ``+I`` for the key's first row, then for each row that
changes the sum ``-U`` with the previous value followed by ``+U`` with the
new one; a row that leaves the sum unchanged emits nothing. ``pos``
orders the two rows a single input row produces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, prefix_scan, running_count, running_sum

INSERT = "+I"
RETRACT = "-U"
UPDATE = "+U"


def sum_changelog(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str = "vc_sum",
    dedup: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Changelog rows ``order, pos, op, *keys, out`` of the running sum of ``value`` per ``keys``."""
    scanned = prefix_scan(
        df.select(order, *keys, value),
        order,
        [running_sum("__sum", value), running_count("__n")],
        keys=keys,
        dedup=dedup,
        rows_per_bucket=rows_per_bucket,
    )
    new = F.col("__sum").cast("bigint")
    old = (F.col("__sum") - F.col(value)).cast("bigint")
    change = F.struct(F.lit(0).alias("pos"), F.lit(RETRACT).alias("op"), old.alias("v"))
    update = F.struct(F.lit(1).alias("pos"), F.lit(UPDATE).alias("op"), new.alias("v"))
    insert = F.struct(F.lit(1).alias("pos"), F.lit(INSERT).alias("op"), new.alias("v"))
    empty = F.array().cast("array<struct<pos:int,op:string,v:bigint>>")
    rows = (
        F.when(F.col("__n") == 1, F.array(insert))
        .when(F.col(value) != 0, F.array(change, update))
        .otherwise(empty)
    )
    return scanned.select(order, *keys, F.explode(rows).alias("__c")).select(
        order,
        F.col("__c.pos").alias("pos"),
        F.col("__c.op").alias("op"),
        *keys,
        F.col("__c.v").alias(out),
    )


def apply_changelog(changelog: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Fold a changelog into a keyed table holding each key's current value.

    The latest ``+I``/``+U`` row per key (by ``order``) is the value; the
    fold is an aggregate, so replaying rows already applied changes nothing.
    """
    upserts = changelog.where(F.col("op").isin(INSERT, UPDATE))
    rank = F.struct(*[F.col(c) for c in order])
    return upserts.groupBy(*keys).agg(F.max_by(F.col(value), rank).alias(value))
