"""Parsing raw text feeds into typed rows, with a reason for every reject.

Each parser adds a ``status`` column (``valid`` or the first rule the
record breaks) next to the typed fields, so one pass over the feed gives
both the typed table (``status = 'valid'``) and its quarantine, and the
two always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import java_split, parse_int, parse_long, piece

VALID = "valid"


def _status(*rules: tuple[Column, str]) -> Column:
    expr = None
    for cond, name in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(VALID))


def parse_click_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status, name, url, ts_ms`` parsed from ``name url millis`` messages.

    Status is ``null`` for a null value (a tombstone), ``short`` for fewer
    than three pieces, ``bad_millis`` when the third piece is not a signed
    64-bit integer, else ``valid``. Extra pieces are ignored.
    """
    staged = df.withColumn("__parts", java_split(F.col(value))).withColumn(
        "__ts", parse_long(piece(F.col("__parts"), 2))
    )
    status = _status(
        (F.col(value).isNull(), "null"),
        (F.size("__parts") < 3, "short"),
        (F.col("__ts").isNull(), "bad_millis"),
    )
    return (
        staged.withColumn("status", status)
        .withColumn("name", F.when(F.col("status") == VALID, piece(F.col("__parts"), 0)))
        .withColumn("url", F.when(F.col("status") == VALID, piece(F.col("__parts"), 1)))
        .withColumn("ts_ms", F.when(F.col("status") == VALID, F.col("__ts")))
        .drop("__parts", "__ts")
    )


def parse_sensor_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status, id, ts, vc`` parsed from ``id seconds level`` lines.

    Status is ``short`` (fewer than three pieces), ``bad_ts`` (second piece
    not a signed 64-bit integer), ``bad_level`` (third piece not a signed
    32-bit integer) or ``valid``.
    """
    staged = (
        df.withColumn("__parts", java_split(F.col(line)))
        .withColumn("__ts", parse_long(piece(F.col("__parts"), 1)))
        .withColumn("__vc", parse_int(piece(F.col("__parts"), 2)))
    )
    status = _status(
        (F.col(line).isNull() | (F.size("__parts") < 3), "short"),
        (F.col("__ts").isNull(), "bad_ts"),
        (F.col("__vc").isNull(), "bad_level"),
    )
    ok = F.col("status") == VALID
    return (
        staged.withColumn("status", status)
        .withColumn("id", F.when(ok, piece(F.col("__parts"), 0)))
        .withColumn("ts", F.when(ok, F.col("__ts")))
        .withColumn("vc", F.when(ok, F.col("__vc")))
        .drop("__parts", "__ts", "__vc")
    )


def parse_sensor_csv(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status, id, ts, vc`` parsed from headerless ``id,ts,vc`` CSV lines.

    One trailing carriage return is removed first; lines then empty get
    status ``blank`` (skipped, not data). A line must split at commas into
    exactly three fields; a first field wholly wrapped in double quotes
    loses them; numbers must be plain signed integers in range.
    """
    text = F.regexp_replace(F.col(line), r"\r\z", "")
    staged = df.withColumn("__text", text).withColumn("__f", F.split(F.col("__text"), ",", -1))
    raw_id = piece(F.col("__f"), 0)
    unquoted = F.when(raw_id.rlike(r'(?s)\A".*"\z') & (F.length(raw_id) >= 2), F.expr("substring(__f[0], 2, length(__f[0]) - 2)")).otherwise(raw_id)
    staged = (
        staged.withColumn("__id", unquoted)
        .withColumn("__ts", parse_long(piece(F.col("__f"), 1)))
        .withColumn("__vc", parse_int(piece(F.col("__f"), 2)))
    )
    status = _status(
        (F.col("__text") == "", "blank"),
        (F.size("__f") != 3, "field_count"),
        (raw_id == "", "empty_id"),
        (F.col("__ts").isNull(), "bad_ts"),
        (F.col("__vc").isNull(), "bad_level"),
    )
    ok = F.col("status") == VALID
    return (
        staged.withColumn("status", status)
        .withColumn("id", F.when(ok, F.col("__id")))
        .withColumn("ts", F.when(ok, F.col("__ts")))
        .withColumn("vc", F.when(ok, F.col("__vc")))
        .drop("__text", "__f", "__id", "__ts", "__vc")
    )


# Outcomes that are skipped rather than rejected (a blank CSV line is not data).
SKIPPED = ("blank",)


def quarantine(parsed: DataFrame, key: str, raw: str) -> DataFrame:
    """Rejected records with their key, raw text and reason (skipped blank lines are not rejects)."""
    rejected = parsed.where((F.col("status") != VALID) & ~F.col("status").isin(*SKIPPED))
    return rejected.select(key, raw, F.col("status").alias("reason"))
