"""Rendering and splitting expressions on edge values."""

from pyspark.sql import functions as F
from eventide.functions.parsing import java_split


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_java_split_edge_cases(spark):
    cases = {" a  b  ": ["", "a", "", "b"], "": [""], "  ": [], "a": ["a"], "a\tb \r": ["a\tb", "\r"], "x ": ["x"]}
    for text, pieces in cases.items():
        assert _one(spark, java_split(F.col("v")), text, "v string") == pieces
    assert _one(spark, java_split(F.col("v")), None, "v string") is None
