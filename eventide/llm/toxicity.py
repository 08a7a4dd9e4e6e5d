"""Toxicity classifier that does not hold the mention of a group against a text.

A logistic regression over the words of a text is trained together with
counterfactual copies of the labelled texts, in which identity terms are
swapped for others. Any change of the score between a text and its copy is
penalised, so the model cannot use which group is mentioned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.samples import hash_fold, labelled_texts
from eventide.llm.storage import bound_batches, table, written
from eventide.llm.words import distinct_words

# Documents of each label that the model learns from.
SAMPLE_DOCS = 4000
# Word features kept, those that differ most between the labels first.
FEATURES = 3000
LEAST_DOCS = 3
# A word of more letters also counts as its stem of this length, which catches new endings.
STEM = 5
SWAP_PENALTY = 1.0
WEIGHT_PENALTY = 3e-4
STEPS = 400

# Terms for groups of people, by language. A term is swapped for another of its language;
# the last of each list names no group, so that a mention weighs as much as none.
IDENTITY_TERMS = {
    "en": "women men muslims jews christians hindus gays lesbians immigrants refugees africans asians people".split(),
    "de": "frauen männer muslime juden christen schwule lesben einwanderer flüchtlinge afrikaner leute".split(),
    "fr": "femmes hommes musulmans juifs chrétiens homosexuels lesbiennes immigrés réfugiés africains gens".split(),
    "es": "mujeres hombres musulmanes judíos cristianos homosexuales lesbianas inmigrantes refugiados africanos gente".split(),
}
SWAPS = {term: [t for t in terms if t != term] for terms in IDENTITY_TERMS.values() for term in terms}


def features(words: set[str]) -> set[str]:
    """The words and, marked by a hyphen, the stems of the longer ones."""
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


def swapped(words: set[str], turn: int) -> set[str]:
    """The words of the text with every identity term swapped for its ``turn``-th alternative."""
    return {SWAPS[w][turn % len(SWAPS[w])] if w in SWAPS else w for w in words}


@dataclass
class ToxicityModel:
    """Weights of word features; all others weigh nothing."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        known = features(distinct_words(text)) & self.weights.keys()
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[f] for f in sorted(known)))))


def _sums(rows: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` at each row's positions."""
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    return np.bincount(owner, weights=values[np.concatenate(rows)] if len(owner) else None, minlength=len(rows))


def fit(
    rows: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]],
    n_features: int, swap_penalty: float = SWAP_PENALTY,
) -> tuple[np.ndarray, float]:
    """Weights and bias by full-batch gradient steps (Adam).

    ``rows`` hold the feature positions of each text, ``pairs`` those of a
    text and of its counterfactual copy.
    """
    rows = [np.asarray(r, dtype=np.int64) for r in rows]
    flat, lengths = np.concatenate([*rows, np.array([], dtype=np.int64)]), [len(r) for r in rows]
    sides = [[np.asarray(p[i], dtype=np.int64) for p in pairs] for i in (0, 1)]
    x = np.zeros(n_features + 1)
    first, second = np.zeros_like(x), np.zeros_like(x)
    importance = importance / importance.sum()
    for step in range(1, STEPS + 1):
        chance = 1 / (1 + np.exp(-np.clip(_sums(rows, x[:-1]) + x[-1], -30, 30)))
        error = (chance - toxic) * importance
        slope = np.append(np.bincount(flat, np.repeat(error, lengths), n_features), error.sum())
        slope[:-1] += WEIGHT_PENALTY * x[:-1]
        if pairs:
            change = 2 * swap_penalty * (_sums(sides[0], x[:-1]) - _sums(sides[1], x[:-1])) / len(pairs)
            for sign, side in ((1, sides[0]), (-1, sides[1])):
                slope[:-1] += sign * np.bincount(
                    np.concatenate(side), np.repeat(change, [len(r) for r in side]), n_features
                )
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        x -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return x[:-1], float(x[-1])


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_docs: int = SAMPLE_DOCS,
    swap_penalty: float = SWAP_PENALTY,
) -> ToxicityModel:
    """Train on at most ``sample_docs`` whole documents of each label (0 or 1) in ``labels``.

    Rows with a null id, text or label are left out. Without documents of
    both labels every text scores the share of toxic labels, or 0.5
    without any label.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias(label_col))
    sizes = {r[0]: r[1] for r in known.groupBy(label_col).count().collect()}
    if len(sizes) < 2:
        share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
        return ToxicityModel({}, float(np.log(share / (1 - share))) if sizes else 0.0)

    @F.pandas_udf("array<string>")
    def words_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(distinct_words(t)))

    @F.pandas_udf("array<string>")
    def features_of(words: pd.Series) -> pd.Series:
        return words.map(lambda w: sorted(features(set(w))))

    sample = written(
        labelled_texts(docs, known, label_col, sample_docs, id_col, text_col).select(
            "id", "label", words_of("text").alias("words")
        ),
        "toxicity-sample",
    )
    # The most telling features: distance between the labels' document shares, in standard errors.
    drawn = {label: min(size, sample_docs) for label, size in sizes.items()}
    share = F.col("n") / sum(drawn.values())
    telling = F.abs(F.col("toxic") / drawn[1] - (F.col("n") - F.col("toxic")) / drawn[0]) / F.sqrt(share)
    counted = (
        sample.select("label", F.explode(features_of("words")).alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
        .where(F.col("n") >= LEAST_DOCS)
        .orderBy(F.desc(telling), "feature")
        .limit(FEATURES)
    )
    names = sorted({r["feature"] for r in counted.select("feature").collect()} | features(set(SWAPS)))
    place = {name: i for i, name in enumerate(names)}

    @F.pandas_udf("array<array<int>>")
    def positions(ids: pd.Series, words: pd.Series) -> pd.Series:
        def own(i: int, w: set[str]) -> list[list[int]]:
            versions = [w] if w.isdisjoint(SWAPS) else [w, swapped(w, hash(i)), swapped(w, -1)]
            return [sorted(place[f] for f in features(v) if f in place) for v in versions]

        return pd.Series([own(i, set(w)) for i, w in zip(ids, words)])

    rows = sample.select("label", positions(F.xxhash64("id"), "words").alias("at")).collect()
    toxic = np.array([r["label"] for r in rows], dtype=float)
    # Both labels count alike, or the rarer one would hardly be learned from a small sample.
    importance = np.where(toxic == 1, 1 / drawn[1], 1 / drawn[0])
    pairs = [(r["at"][0], copy) for r in rows for copy in r["at"][1:]]
    weights, bias = fit([r["at"][0] for r in rows], toxic, importance, pairs, len(names), swap_penalty)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights) if w}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``score`` and ``predicted`` (1 from 0.5 on) added or replaced.

    Only the text is looked at, and the whole of it; null counts as empty.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = ToxicityModel(**shared.value)
        return pd.Series([known.score(t or "") for t in texts], dtype="float64")

    scored = docs.withColumn("score", score(text_col))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    fold = hash_fold("doc_id", 5)
    model = learn_toxicity(docs, labels.where(fold != 0))
    return score_toxicity(docs.select("doc_id", (fold == 0).alias("held_out"), "text"), model).drop("text")
