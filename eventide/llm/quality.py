"""Text quality by attention over passages.

Only whole documents are labelled, but a document can be good in most
places and worthless in some. Every passage is encoded; a gated attention
network, trained from the document labels alone, learns which passages
decide; and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.samples import hash_fold, labelled_texts
from eventide.llm.storage import bound_batches, table
from eventide.llm.words import blocks

# Documents of each label that the model learns from.
SAMPLE_DOCS = 3000
# Passages of a document that it learns from, spread evenly over the whole text.
SAMPLE_PASSAGES = 64
PASSAGE_CHARS = 1000
ENCODED = 12
STEPS = 500
GOOD_FROM = 0.7

# Bytes are counted by kind: each punctuation mark, digits, upper case, lower case, space, other white space, the rest.
KINDS = [*string.punctuation, string.digits, string.ascii_uppercase, string.ascii_lowercase, " ", "\t\n\r\v\f"]
KIND_OF = np.full(256, len(KINDS))
for _kind, _chars in enumerate(KINDS):
    KIND_OF[list(_chars.encode())] = _kind
MEASURES = len(KINDS) + 1 + 3


def measure(passage: str) -> np.ndarray:
    """Shares of the kinds of bytes, variety of words and of word pairs, and word length."""
    out = np.zeros(MEASURES)
    data, words = passage.encode("utf-8", "replace"), passage.lower().split()
    if words:
        counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
        out[: len(KINDS) + 1] = np.bincount(KIND_OF, weights=counts) / len(data)
        pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
        out[-3:] = len(set(words)) / len(words), pairs, min(len(data) / len(words), 100) / 10
    return out


def passages(text: str) -> np.ndarray:
    """A row of measures for each passage of the whole text; one row of zeros for an empty text."""
    return np.array([measure(p) for p in blocks(text, PASSAGE_CHARS)] or [np.zeros(MEASURES)])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Passage encoder, gated attention and the classifier of the weighted mean."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, measured: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages begin at ``starts``, with the steps that lead there."""
        w = self.weights
        x = (measured - self.centre) / self.spread
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(h @ w["signal"]), _logistic(h @ w["gate"])
        raw = np.exp(np.clip((signal * gate) @ w["attend"], -30, 30))
        doc = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(measured))))
        attention = raw / np.add.reduceat(raw, starts)[doc]
        mean = np.add.reduceat(attention[:, None] * h, starts)
        score = _logistic(mean @ w["classify"] + w["classify_bias"])
        return {"x": x, "h": h, "signal": signal, "gate": gate, "doc": doc, "attention": attention, "mean": mean, "score": score}

    def slopes(self, s: dict[str, np.ndarray], starts: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """How the loss changes with each weight, given the ``error`` of each document's score."""
        w, h, a = self.weights, s["h"], s["attention"]
        pull = np.outer(error, w["classify"])[s["doc"]]
        worth = a * (pull * h).sum(axis=1)
        attend = worth - a * np.add.reduceat(worth, starts)[s["doc"]]
        through = np.outer(attend, w["attend"])
        signal = through * s["gate"] * (1 - s["signal"] ** 2)
        gate = through * s["signal"] * s["gate"] * (1 - s["gate"])
        encode = (a[:, None] * pull + signal @ w["signal"].T + gate @ w["gate"].T) * (1 - h**2)
        return {
            "encode": s["x"].T @ encode,
            "encode_bias": encode.sum(axis=0),
            "signal": h.T @ signal,
            "gate": h.T @ gate,
            "attend": (s["signal"] * s["gate"]).T @ attend,
            "classify": s["mean"].T @ error,
            "classify_bias": error.sum(keepdims=True),
        }

    def score(self, text: str) -> float:
        """Probability that the text is good."""
        return float(self.forward(passages(text), np.array([0]))["score"][0])


def fit(measured: np.ndarray, starts: np.ndarray, good: np.ndarray, importance: np.ndarray, seed: int = 0) -> QualityModel:
    """Train on documents whose passages begin at ``starts``, by full-batch gradient steps (Adam)."""
    draw = np.random.default_rng(seed).normal
    shapes = {
        "encode": (MEASURES, ENCODED), "encode_bias": ENCODED, "signal": (ENCODED, ENCODED), "gate": (ENCODED, ENCODED),
        "attend": ENCODED, "classify": ENCODED, "classify_bias": 1,
    }
    # Measures that hardly vary in the sample are not blown up.
    model = QualityModel(measured.mean(axis=0), measured.std(axis=0) + 0.01, {k: draw(0, 0.2, n) for k, n in shapes.items()})
    first, second = ({k: np.zeros(n) for k, n in shapes.items()} for _ in range(2))
    importance = importance / importance.sum()
    for step in range(1, STEPS + 1):
        state = model.forward(measured, starts)
        for k, slope in model.slopes(state, starts, (state["score"] - good) * importance).items():
            slope = slope + 1e-4 * model.weights[k]
            first[k], second[k] = 0.9 * first[k] + 0.1 * slope, 0.999 * second[k] + 0.001 * slope**2
            model.weights[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_docs: int = SAMPLE_DOCS,
) -> QualityModel:
    """Train on at most ``sample_docs`` documents of each label (0 or 1) in ``labels``.

    Rows with a null id, text or label are left out. Without any labelled
    text every text scores 0.5. Repeated rows of a chosen document all count.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias(label_col))
    sizes = {r[0]: r[1] for r in known.groupBy(label_col).count().collect()}

    @F.pandas_udf("array<array<float>>")
    def measured(texts: pd.Series) -> pd.Series:
        def own(text: str) -> list:
            found = passages(text)
            spread = np.linspace(0, len(found) - 1, min(len(found), SAMPLE_PASSAGES)).astype(int)
            return found[spread].astype(np.float32).tolist()

        return texts.map(own)

    sample = labelled_texts(docs, known, label_col, sample_docs, id_col, text_col)
    rows = sample.select("label", measured("text").alias("passages")).toPandas()
    if rows.empty:
        empty = fit(np.zeros((1, MEASURES)), np.array([0]), np.array([0.5]), np.ones(1))
        empty.weights = {k: np.zeros_like(w) for k, w in empty.weights.items()}
        return empty
    good = rows["label"].to_numpy(dtype=float)
    importance = np.array([sizes[label] / min(sizes[label], sample_docs) for label in rows["label"]])
    stacked = [np.stack(p).astype(float) for p in rows["passages"]]
    starts = np.cumsum([0, *(len(p) for p in stacked[:-1])])
    return fit(np.concatenate(stacked), starts, good, importance)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``score`` and ``predicted`` (1 from 0.7 on) added or replaced.

    Only the text is looked at, and the whole of it; null counts as empty.
    Repeated rows get the same score.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = QualityModel(**shared.value)
        return pd.Series([known.score(t or "") for t in texts], dtype="float64")

    scored = docs.withColumn("score", score(text_col))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    fold = hash_fold("doc_id", 4)
    model = learn_quality(docs, labels.where(fold != 2))
    return score_quality(docs.select("doc_id", (fold == 2).alias("held_out"), "text"), model).drop("text")
