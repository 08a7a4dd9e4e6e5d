"""Column expressions for splitting and validating raw text records.

The raw feeds are space-separated records written by a Java producer, so
splitting follows Java's ``String.split(" ")``: every single space is a
separator, empty pieces are kept except trailing ones, an empty string is
one empty piece, and a string of spaces only yields no pieces. Nothing is
trimmed or case-folded. All of it stays inside Catalyst expressions, so it
runs in generated code next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by ASCII digits: the only text a Java
# Long.parseLong / Integer.parseInt accepts (no spaces, no decimals).
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def java_split(col: Column | str, sep: str = " ") -> Column:
    """Split like Java's ``split`` on a single literal character.

    Trailing empty pieces are dropped; an empty string gives ``[""]`` and
    a non-empty string made only of separators gives ``[]``.
    """
    c = F.col(col) if isinstance(col, str) else col
    sep_lit = F.lit(sep)
    stripped = F.rtrim(c, sep_lit) if sep != " " else F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _regex_quote(sep), -1))
    )


def _regex_quote(sep: str) -> str:
    return "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep


def parse_long(piece: Column) -> Column:
    """The piece as a 64-bit integer, or null when Java would reject it."""
    return F.when(piece.rlike(SIGNED_DIGITS), piece.try_cast("bigint"))


def parse_int(piece: Column) -> Column:
    """The piece as a 32-bit integer, or null when Java would reject it."""
    return F.when(piece.rlike(SIGNED_DIGITS), piece.try_cast("int"))


def piece(pieces: Column, index: int) -> Column:
    """The 0-based piece, or null when the array is shorter."""
    return F.get(pieces, index)
