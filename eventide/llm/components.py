"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``).

    ``component`` is the smallest node that can be reached. Rounds of two
    steps re-hang edges on the smallest neighbour until every component is
    a star: first each node passes its smallest neighbour to its larger
    ones, then to its smaller ones. The number of edges never grows, the
    minima combine before the shuffle, and a node with very many
    neighbours is split by the skew handling of the joins. Edges with a
    null end and loops are ignored; an empty graph gives no rows.
    """
    links = written(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "components",
    )
    before = None
    while (now := _digest(links)) != before:
        before = now
        links = written(_to_smaller(_to_larger(links)), "components")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct()
    )


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour or the node itself."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(smallest.hint("merge"), "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _to_smaller(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest.hint("merge"), "high").where(F.col("low") != F.col("least"))
    return smallest.union(moved.select("low", "least")).toDF("high", "low").distinct()
