"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent: 1
keeps the natural shares, 0 makes all sources equal. The exponent is
found by bisection, as flat as a limit on repetition allows or as natural
as a wanted entropy allows. The weights are then realised exactly: every
block of the mixture has a token budget for each source, filled from a
random permutation of its documents, a new one for each pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.storage import table, unused_name, written

MOST_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
# Each round of the search tries this many exponents at once, which is five steps of bisection.
POINTS = 31
ROUNDS = 5
# Documents of a source that one task puts in order.
ORDERED_DOCS = 10_000


def word_tokens(text_col: str = "text") -> Column:
    """Words between white space, and one token for the end of the document."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("bigint") + 1


def _exponent(sources: DataFrame, most_repeats: float, least_entropy: float | None) -> float:
    """The smallest exponent within the repetition limit, or the greatest that gives the entropy."""
    low, high = 0.0, 1.0
    share, a = F.col("share"), F.col("exponent")
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / (POINTS + 1) for i in range(POINTS + 2)]
        measured = (
            sources.select("share", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
            .groupBy("exponent")
            .agg(
                (F.max(F.pow(share, a - 1)) / F.min(F.pow(share, a - 1))).alias("repeats"),
                F.sum(F.pow(share, a)).alias("total"),
                F.sum(F.pow(share, a) * F.log(share)).alias("logs"),
            )
            .withColumn("entropy", F.log("total") - a * F.col("logs") / F.col("total"))
            .orderBy("exponent")
            .collect()
        )
        if least_entropy is None:
            fits = [r["exponent"] for r in measured if r["repeats"] <= most_repeats]
            high = min(fits, default=high)
            low = max([t for t in tried if t < high], default=high)
        else:
            fits = [r["exponent"] for r in measured if r["entropy"] >= least_entropy]
            low = max(fits, default=low)
            high = min([t for t in tried if t > low], default=low)
    return high if least_entropy is None else low


def source_weights(
    documents: DataFrame, most_repeats: float = MOST_REPEATS, least_entropy: float | None = None
) -> DataFrame:
    """``source, docs, total, weight, budget``: each source's share of the mixture and its tokens in it.

    ``documents`` has ``source`` and ``tokens`` (at least 1 each). The
    mixture is the smallest that uses every document at least once, so no
    source is cut. A null source is a source like any other. An entropy (in
    nats) that no exponent reaches gives equal weights.
    """
    sources = documents.groupBy("source").agg(F.count("*").alias("docs"), F.sum("tokens").alias("total"))
    overall = sources.agg(F.sum("total").alias("overall"))
    # The one row of the overall total joins every source.
    shares = written(sources.join(F.broadcast(overall)).withColumn("share", F.col("total") / F.col("overall")), "sources")
    exponent = _exponent(shares, most_repeats, least_entropy)
    raw = shares.withColumn("raw", F.pow("share", F.lit(exponent)))
    scale = raw.agg(F.sum("raw").alias("raws"), F.max(F.col("total") / F.col("raw")).alias("scale"))
    return raw.join(F.broadcast(scale)).select(
        "source", "docs", "total", (F.col("raw") / F.col("raws")).alias("weight"),
        (F.col("raw") * F.col("scale")).alias("budget"), (F.col("raws") * F.col("scale")).alias("mixture"),
    )


def mixture_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    tokens: Column | None = None,
    most_repeats: float = MOST_REPEATS,
    least_entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Where each document comes in the mixture: ``block, id_col, source_col, repeat, tokens, weight``.

    A document appears once for each ``repeat`` (from 0). In every block a
    source has its weight's share of ``block_tokens``, give or take one
    document. Rows that share id and source stay together as one document.
    Null ids and sources are values like any other. An empty table gives no
    rows. Texts themselves are not moved.
    """
    tokens = word_tokens() if tokens is None else tokens
    documents = written(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), tokens.alias("tokens"))
        .groupBy("id", "source")
        .agg(F.sum("tokens").alias("tokens")),
        "mixture-documents",
    )
    weights = written(source_weights(documents, most_repeats, least_entropy), "mixture-weights")
    passes = F.ceil(F.col("budget") / F.col("total") - 1e-9).cast("int")
    # A random place from 0 to 1 in each pass; neighbouring places share a bucket of bounded size.
    place = F.pmod(F.xxhash64("id", "repeat"), F.lit(1 << 52)) / float(1 << 52)
    dealt = (
        documents.alias("d")
        .join(weights.alias("w"), F.col("d.source").eqNullSafe(F.col("w.source")))
        .select("d.*", "docs", "total", "weight", "budget", "mixture", F.explode(F.sequence(F.lit(0), passes - 1)).alias("repeat"))
        .withColumn("place", place)
        .withColumn("bucket", F.floor(F.col("place") * F.ceil(F.col("docs") / ORDERED_DOCS)))
    )
    group = ["source", "repeat", "bucket"]
    before = Window.partitionBy("source").orderBy("repeat", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        dealt.groupBy(*group)
        .agg(F.sum("tokens").alias("held"))
        .select(*group, F.coalesce(F.sum("held").over(before), F.lit(0)).alias("carried"))
    )
    within = Window.partitionBy(*group).orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("earlier", F.coalesce(F.sum("tokens").over(within), F.lit(0))).alias("p")
    start = F.col("earlier") + F.col("carried")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"c.{c}")) for c in group]
    return (
        placed.join(carried.alias("c"), same)
        .where(start < F.col("budget") - 0.5)
        .select(
            F.floor(start / F.col("budget") * F.ceil(F.col("mixture") / block_tokens)).alias("block"),
            F.col("id").alias(id_col), F.col("p.source").alias(source_col), F.col("p.repeat").alias("repeat"),
            "tokens", "weight",
        )
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture has it and block by block. See ``mixture_plan``.

    Written to files, neighbouring rows belong to one block, in which every
    source has its share.
    """
    plan = mixture_plan(docs, id_col, source_col, **options).select(id_col, source_col, "block")
    same = docs[id_col].eqNullSafe(plan[id_col]) & docs[source_col].eqNullSafe(plan[source_col])
    block = unused_name(docs, "block")
    rows = docs.join(plan, same).select(*(docs[f"`{c}`"] for c in docs.columns), plan["block"].alias(block))
    return rows.repartitionByRange(block).sortWithinPartitions(block).drop(block)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents, as even as repeating no source more than twice allows."""
    return mixture_plan(table(spark, data_dir, "documents"))
