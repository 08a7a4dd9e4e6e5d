"""Language identification by prediction by partial matching.

For every language a tree of byte contexts up to three bytes long is
learned once and then frozen. A text is scored by the exact number of bits
each language's tree needs to code it; the language with the shortest code
wins. A byte unseen in a context is coded by an escape and then in the
next shorter context, among the bytes not yet ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.samples import hash_fold, labelled_texts
from eventide.llm.storage import bound_batches, table, unused_name

UNDETERMINED = "und"
# Documents per language that the trees are learned from.
SAMPLE_DOCS = 1000
# Texts are coded in blocks of this many bytes.
BLOCK_BYTES = 1 << 16
# Four-byte sequences whose bits are remembered from text to text, as a power of two.
REMEMBERED = 17
# A longer text counts as this many bytes of evidence, for its bytes are not independent.
EVIDENCE_BYTES = 200
START = np.frombuffer(b"\n\n\n", dtype=np.uint8)


@dataclass
class SparseBits:
    """Bits by byte sequence and language, for the pairs that were seen, sorted by sequence."""

    sequences: np.ndarray
    starts: np.ndarray  # of each sequence's part of ``language`` and ``bits``, and their end
    language: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, language: np.ndarray, sequence: np.ndarray, bits: np.ndarray) -> SparseBits:
        order = np.argsort(sequence, kind="stable")
        sequences, starts = np.unique(sequence[order], return_index=True)
        return cls(
            sequences, np.append(starts, len(order)),
            language[order].astype(np.int32), bits[order].astype(np.float32),
        )

    def add_to(self, rows: np.ndarray, wanted: np.ndarray) -> None:
        """Add the bits of each ``wanted`` sequence to its row, which has a place for each language."""
        at = np.minimum(np.searchsorted(self.sequences, wanted), len(self.sequences) - 1)
        row = np.flatnonzero(self.sequences[at] == wanted)
        first, held = self.starts[at[row]], self.starts[at[row] + 1] - self.starts[at[row]]
        entries = np.repeat(first - np.cumsum(held) + held, held) + np.arange(held.sum())
        rows[np.repeat(row, held), self.language[entries]] += self.bits[entries]


@dataclass
class LanguageModel:
    """Frozen code lengths of every byte after every context, for each language.

    A byte's bits are those after its last context byte, and what each
    longer context adds: ``escapes`` for a context that was seen, and
    ``seen`` for a byte that was seen in it. So only what was seen is stored.
    """

    languages: list[str]
    after_one: np.ndarray  # by two bytes: a row with the bits each language needs for the second
    escapes: list[SparseBits]  # for contexts of two and of three bytes
    seen: list[SparseBits]  # for these contexts and the byte that follows

    def __post_init__(self):
        self.remembered = np.full(1 << REMEMBERED, -1, dtype=np.int64)
        self.rows = np.zeros((1 << REMEMBERED, len(self.languages)), dtype=np.float32)

    def plain(self) -> dict:
        """The model as lists and arrays, without what was remembered."""
        kept = {k: v for k, v in vars(self).items() if k not in ("remembered", "rows")}
        return kept | {k: [vars(s) for s in kept[k]] for k in ("escapes", "seen")}

    @classmethod
    def of(cls, plain: dict) -> LanguageModel:
        return cls(**plain | {k: [SparseBits(**s) for s in plain[k]] for k in ("escapes", "seen")})

    def bits(self, four: np.ndarray) -> np.ndarray:
        """For each four-byte sequence, the bits each language needs for its last byte after the others."""
        rows = self.after_one[four & 0xFFFF]
        for escapes, seen, used in zip(self.escapes, self.seen, (four & 0xFFFFFF, four)):
            escapes.add_to(rows, used >> 8)
            seen.add_to(rows, used)
        return rows

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        total, data = np.zeros(len(self.languages)), np.frombuffer(text, dtype=np.uint8)
        for start in range(0, len(data), BLOCK_BYTES):
            before = data[start - 3 : start] if start else START
            s = np.concatenate([before, data[start : start + BLOCK_BYTES]]).astype(np.int64)
            four = (s[:-3] << 24) | (s[1:-2] << 16) | (s[2:-1] << 8) | s[3:]
            place = ((four * 2654435761) & 0xFFFFFFFF) >> (32 - REMEMBERED)
            held = self.remembered[place] == four
            total += self.rows[place[held]].sum(axis=0, dtype=np.float64)
            if not held.all():
                new, first, times = np.unique(four[~held], return_index=True, return_counts=True)
                rows, place = self.bits(new), place[~held][first]
                total += times @ rows.astype(np.float64)
                self.remembered[place] = new
                kept = self.remembered[place] == new  # of two sequences with one place, one stays
                self.rows[place[kept]] = rows[kept]
        return total

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language with the shortest code and its share of the evidence."""
        if not self.languages or not text:
            return UNDETERMINED, 0.0
        lengths = self.code_lengths(text)
        best = int(np.argmin(lengths))
        margin = (lengths[best] - lengths) * min(1.0, EVIDENCE_BYTES / len(text))
        return self.languages[best], float(1 / np.exp2(margin).sum())


def _coded(sequence: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The contexts of distinct sequences, the bits that an escape adds in each, each sequence's context, and its last byte's chance.

    ``shorter`` is that byte's chance in the next shorter context. A byte
    unseen in a context has its chance there, as a share of all unseen ones.
    """
    contexts, at = np.unique(sequence >> 8, return_inverse=True)
    total, kinds = np.bincount(at, weights=counts), np.bincount(at)
    escape = np.where(kinds < 256, kinds / (total + kinds), 0)
    rest = 1 - np.bincount(at, weights=shorter)
    added = np.log2(np.where(kinds < 256, rest / np.where(kinds < 256, escape, 1), 1))
    return contexts, added, at, (1 - escape[at]) * counts / total[at]


def build_model(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """The model for four-byte sequences: their language's position, their bytes as a number, and how often they occur."""
    n = len(languages)
    if not n:
        return LanguageModel([], np.zeros((1 << 16, 0), np.float32), [], [])
    bits, chance, known = np.full((n, 1, 256), 8.0), None, None
    escapes, seen = [], []
    for length in (1, 2, 3, 4):
        # A language's position stands before the bytes, so that its sequences stay apart.
        keys, at = np.unique((language << 8 * length) | (grams & ((1 << 8 * length) - 1)), return_inverse=True)
        own, sequence = keys >> 8 * length, keys & ((1 << 8 * length) - 1)
        if length == 1:
            shorter = np.full(len(keys), 1 / 256)
        else:
            suffix = (own << 8 * (length - 1)) | (sequence & ((1 << 8 * (length - 1)) - 1))
            shorter = chance[np.searchsorted(known, suffix)]
        contexts, added, context, chance = _coded(keys, np.bincount(at, weights=counts), shorter)
        known, width = keys, 8 * (length - 1)
        context_of, owner = contexts & ((1 << width) - 1), contexts >> width
        if length <= 2:
            bits = np.repeat(bits, 256 ** (length - 1), axis=1)
            bits[owner, context_of] += added[:, None]
            bits[own, sequence >> 8, sequence & 255] = -np.log2(chance)
        else:
            escapes.append(SparseBits.of(owner, context_of, added))
            seen.append(SparseBits.of(own, sequence, np.log2(shorter / chance) - added[context]))
    return LanguageModel(languages, np.ascontiguousarray(bits.reshape(n, -1).T, dtype=np.float32), escapes, seen)


def _four_grams(texts: DataFrame) -> DataFrame:
    """How often each sequence of four bytes occurs in the texts of each language."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(text.as_py(), dtype=np.uint8)
                for start in range(0, len(data), BLOCK_BYTES):
                    before = data[start - 3 : start] if start else START
                    s = np.concatenate([before, data[start : start + BLOCK_BYTES]]).astype(np.int64)
                    grams, counts = np.unique(
                        (s[:-3] << 24) | (s[1:-2] << 16) | (s[2:-1] << 8) | s[3:], return_counts=True
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts, pa.int64())],
                        names=["lang", "gram", "n"],
                    )

    return texts.mapInArrow(rows, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def has_letters(text_col: str = "text") -> Column:
    """Whether a text can be in a language at all; null for a null text."""
    return F.col(text_col).rlike(r"\p{L}")


def _plain(text_col: str) -> Column:
    return F.lower(text_col).cast("binary")


def learn_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
) -> LanguageModel:
    """Learn context trees from at most ``sample_docs`` whole documents of each language.

    Rows with a null language, id or text are left out. Without any
    labelled row the model knows no language.
    """
    bound_batches(docs.sparkSession)
    sample = labelled_texts(docs, docs, lang_col, sample_docs, id_col, text_col)
    found = _four_grams(sample.select("label", _plain("text"))).toPandas()
    languages = sorted(found["lang"].unique())
    position = found["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    return build_model(languages, position, found["gram"].to_numpy(np.int64), found["n"].to_numpy(np.float64))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1) added or replaced.

    Only the text is looked at, and the whole of it. Texts that are null or
    have no letter get ``und`` and score 0. Equal code lengths go to the
    language that sorts first. Repeated rows get the same result.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model.plain())

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = LanguageModel.of(shared.value)
        for texts in batches:
            yield pd.DataFrame([known.predict(t or b"") for t in texts], columns=["lang_pred", "score"])

    readable = F.when(has_letters(text_col), _plain(text_col))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    found = unused_name(docs, "language found")
    return docs.withColumn(found, predict(readable)).select(*others, f"`{found}`.lang_pred", f"`{found}`.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the documents."""
    docs = table(spark, data_dir, "documents")
    fold = hash_fold("doc_id", 5)
    model = learn_languages(docs.where(fold != 0))
    return identify_languages(docs.select("doc_id", (fold == 0).alias("held_out"), "text"), model).drop("text")
