"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one
into the other. A word's more usual form is the near word that occurs most,
if it occurs clearly more often.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import bound_batches, written
from eventide.llm.words import blocks

# Runs of Latin letters, with the accented ones of western European languages.
LATIN_RUN = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH, LEAST_COUNT = 5, 3
# A form occurs at least so many times as often as its variant.
DOMINANCE = 2
# The alphabet is split into so many parts. One edit changes at most two letter counts, so all other parts agree.
PARTS = 4
# Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 200_000


def latin_words(text: str) -> Iterator[list[str]]:
    """All runs of Latin letters of a text, block by block, with only A-Z lower-cased."""
    for block in blocks(text):
        yield LATIN_RUN.findall(block.encode().lower().decode())


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each word occurs in all texts; null texts have none."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "word": pa.array(counts.keys(), pa.string()),
                "n": pa.array(counts.values(), pa.int64()),
            })

        for batch in batches:
            for text in batch.column(0):
                for words in latin_words(text.as_py() or ""):
                    counts.update(words)
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    bound_batches(docs.sparkSession)
    return docs.select(text_col).mapInArrow(rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: DataFrame) -> DataFrame:
    """``words`` with a row for each ``signature``; two near words share at least one.

    The letters of a word, as a multiset, are a binary vector in which near
    words differ at no more than two places. These lie in at most two parts
    of the alphabet, so for some choice of two parts to leave out, the
    letters of all others are the same. As one edit also leaves one half of
    the word alone, that half belongs to the signature as well. ``longer``
    is the length of the longer word of a pair: the word's own or one more.
    """
    kept = [[p for p in range(PARTS) if p not in left_out] for left_out in combinations(range(PARTS), 2)]
    letters = "array_sort(split(word, ''))"
    projected = ", ".join(
        f"xxhash64({i}, filter(letters, c -> ascii(c) % {PARTS} in ({', '.join(map(str, parts))})))"
        for i, parts in enumerate(kept)
    )
    halves = "array(left(word, longer div 2), concat('-', right(word, longer - longer div 2)))"
    return (
        words.withColumn("letters", F.expr(letters))
        .withColumn("projection", F.explode(F.expr(f"array({projected})")))
        .withColumn("longer", F.explode(F.expr("array(char_length(word), char_length(word) + 1)")))
        .withColumn("half", F.explode(F.expr(halves)))
        .select(*words.columns, F.xxhash64("projection", "longer", "half").alias("signature"))
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every two near words, in both directions, of a table ``word, n``.

    Words that share a signature meet in a join that checks their distance.
    """
    signed = signatures(words)
    other = signed.toDF("other", "other_n", "signature")
    checked = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    pairs = signed.join(other.hint("merge"), (signed["signature"] == other["signature"]) & checked)
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def spelling_variants(
    counts: DataFrame,
    least_length: int = LEAST_LENGTH,
    least_count: int = LEAST_COUNT,
    dominance: float = DOMINANCE,
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``counts`` (``word, n``) that is long and common enough.

    ``form`` is the near word that occurs most (of several, the first in
    code-point order), if it occurs at least ``dominance`` (over 1) times as
    often; else it and ``form_n`` are null. ``root`` is the last word that
    is reached from form to form, or the word itself. ``n_near`` counts all
    near words. Null words are left out; an empty table gives no rows.
    """
    words = written(
        counts.select("word", "n").where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "words"
    )
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    forms = (
        near_words(words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))
    )
    usual = F.col("form_n") >= F.lit(dominance) * F.col("n")
    found = written(
        words.join(forms.hint("merge"), "word", "left").select(
            "word",
            F.when(usual, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(usual, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame) -> DataFrame:
    """``word, root`` at the end of each chain of ``steps``; every round doubles the steps that a word has taken.

    Counts at least double from form to form when dominance is two, so a few rounds do.
    """
    while True:
        onward = steps.toDF("root", "further")
        moved = written(
            steps.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"),
            "word-roots",
        )
        steps = moved.select("word", "root")
        if moved.where("further is not null").isEmpty():
            return steps
