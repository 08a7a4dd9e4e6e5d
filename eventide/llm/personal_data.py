"""Finding and removing personal data, and the words that give it away.

Addresses and numbers are found by their form. A word can reveal such an
entity as well, if it hardly occurs in documents without it. How much a
word discloses is estimated over the whole corpus: the information that it
gives about the entity (their pointwise mutual information), as a share of
all the information that the entity holds.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import bound_batches, table, written
from eventide.llm.words import LETTERS, distinct_words

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# A word is removed if it discloses this share of what there is to know about an entity.
DISCLOSURE = 0.8
# They must meet in so many different documents; a copy of a document shows nothing new.
LEAST_DOCS = 2
# Words that a task counts before it hands the counts on.
COUNTED_WORDS = 100_000
# Two documents are copies if one of these bands of word samples agrees: nearly always where 80 % of the words do.
BANDS, BAND_SAMPLES = 8, 3
SAMPLERS = np.random.default_rng(17).integers(1 << 62, size=BANDS * BAND_SAMPLES, dtype=np.uint64) * 2 + 1

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits, which keeps long runs from being read again and again.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that text without one costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _is_address(match: str) -> bool:
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match.split(".")))


def _is_card(match: str) -> bool:
    """16 to 19 digits that pass the Luhn check."""
    digits = [int(d) for d in NO_DIGIT.sub("", match)] if len(match) < 40 else []
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(NO_DIGIT.sub("", match)) <= 15


FORMS = (("ip", ADDRESS, _is_address), ("card", CARD, _is_card), ("phone", PHONE, _is_phone))


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all addresses and numbers, by kind and then start, in code points."""
    found = [("email", start, end) for start, end in _emails(text)]
    for kind, form, holds in FORMS:
        found += [(kind, m.start(), m.end()) for m in form.finditer(text) if holds(m.group())]
    return found


def _bands(words: list[str]) -> list[int]:
    """Hashes of words drawn from a text's vocabulary by fixed rules, so that texts with the same words draw the same."""
    if not words:
        return [0] * BANDS
    hashes = np.array([zlib.crc32(w.encode("utf-8", "replace")) for w in words], dtype=np.uint64)
    drawn = np.array([(hashes * rule).min() for rule in SAMPLERS]).reshape(BANDS, BAND_SAMPLES)
    return (drawn * SAMPLERS[:BAND_SAMPLES]).sum(axis=1, dtype=np.uint64).view(np.int64).tolist()


def _entities(text: str) -> tuple[list, list, list, list]:
    """Spans of a text and its entities; if it has any, also all its words and their bands."""
    spans = find_entities(text)
    entities = set()
    for kind, start, end in spans:
        match = text[start:end]
        value = match if kind == "ip" else match.lower() if kind == "email" else NO_DIGIT.sub("", match)
        entities.add(f"{kind} {value}")
    words = sorted(distinct_words(text)) if spans else []
    return spans, sorted(entities), words, _bands(words) if spans else []


class WordFilter:
    """A fixed-size bitmap of word hashes: it knows every word of a table, and now and then a stranger."""

    BITS = 1 << 20

    def __init__(self, terms: DataFrame):
        hashed = terms.select(F.pmod(F.crc32(F.col("term").cast("binary")), F.lit(self.BITS)).alias("hash"))
        maps = hashed.groupBy(F.bitmap_bucket_number("hash").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("hash")).alias("bits")
        )
        parts = {r["part"]: r["bits"] for r in maps.collect()}  # at most BITS / 32768 rows of 4 KB
        self.parts = {k: bytes(v) for k, v in parts.items()}

    def known(self, words: set[str]) -> list[str]:
        if not self.parts:
            return []
        found = []
        for word in words:
            bit = zlib.crc32(word.encode("utf-8", "replace")) % self.BITS
            # The first bucket begins at 1, so that value 32768 is its last and 0 belongs to bucket 0.
            part = self.parts.get(0 if bit == 0 else 1 + (bit - 1) // 32768)
            position = 0 if bit == 0 else (bit - 1) % 32768
            if part and part[position // 8] >> (position % 8) & 1:
                found.append(word)
        return found


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _holders(found: DataFrame) -> DataFrame:
    """``entity, doc, fresh`` for each entity of a document; ``fresh`` is false for copies of another that holds it."""
    banded = found.select(
        F.xxhash64("id", "text_hash").alias("doc"), F.explode("entities").alias("entity"), "bands"
    ).select("doc", "entity", F.posexplode("bands").alias("at", "band"))
    first = banded.groupBy("entity", "at", "band").agg(F.min("doc").alias("first"))
    return (
        banded.join(first, ["entity", "at", "band"])
        .groupBy("entity", "doc")
        .agg(F.bool_and(F.col("doc") == F.col("first")).alias("fresh"))
    )


def _likely_terms(found: DataFrame, disclosure: float, least_docs: int) -> DataFrame:
    """``term, most_docs``: words that share at least ``least_docs`` different documents with an entity.

    With n documents in all, e of them holding the entity, t the word and
    b both, the word gives log(n b / (e t)) of log(n / e). It discloses
    enough if t is at most ``most_docs``. Entities that occur in the same
    documents are looked at once.
    """
    n = found.count()
    holders = written(_holders(found), "personal-data-holders")
    repeated = (
        holders.groupBy("entity")
        .agg(F.count("*").alias("e"), F.bit_xor("doc").alias("docs"), F.count_if("fresh").alias("different"))
        .where((F.col("different") >= least_docs) & (F.col("e") < n))
        .dropDuplicates(["e", "docs"])
        .select("entity", "e")
    )
    words = found.select(F.xxhash64("id", "text_hash").alias("doc"), F.explode("words").alias("term"))
    return (
        holders.join(repeated, "entity")
        .join(words, "doc")
        .groupBy("entity", "e", "term")
        .agg(F.count("*").alias("b"), F.count_if("fresh").alias("different"))
        .where(F.col("different") >= least_docs)
        .groupBy("term")
        .agg(F.max(F.col("b") * F.pow(n / F.col("e"), F.lit(1 - disclosure))).alias("most_docs"))
    )


def _places(text: str, words: set[str]) -> list[tuple[str, int, int]]:
    """Where ``words`` stand in a text outside its addresses and numbers."""
    taken = np.zeros(len(text) + 1, dtype=bool)
    for _, start, end in find_entities(text):
        taken[start:end] = True
    hits = ((m.group().lower(), m.start(), m.end()) for m in LETTERS.finditer(text))
    return [h for h in hits if h[0] in words and not taken[h[1] : h[2]].any()]


def _mentions(texts: DataFrame, words: WordFilter, most_docs: float) -> DataFrame:
    """In one reading of all texts: places of ``words``, and in how many documents of a task each occurs.

    A row has either ``start`` and ``end`` or the count ``docs``. A word
    that a task has met in more than ``most_docs`` documents is too common
    to disclose anything, so no further places of it are listed.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            found = []
            for row_id, text_hash, text in batch.itertuples(index=False):
                held = words.known(distinct_words(text))
                counts.update(held)
                if rare := {w for w in held if counts[w] <= most_docs}:
                    found += [(row_id, text_hash, *place, None) for place in _places(text, rare)]
            if len(counts) > COUNTED_WORDS:
                found += [(None, None, word, None, None, n) for word, n in counts.items()]
                counts.clear()
            yield pd.DataFrame(found, columns=columns, dtype=object)
        yield pd.DataFrame([(None, None, word, None, None, n) for word, n in counts.items()], columns=columns, dtype=object)

    columns = ["id", "text_hash", "term", "start", "end", "docs"]
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(rows, f"id {id_type}, text_hash bigint, term string, start int, end int, docs bigint")


def personal_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    disclosure: float = DISCLOSURE,
    least_docs: int = LEAST_DOCS,
) -> DataFrame:
    """``id, text_hash, spans`` for every row of ``docs``: kind, start and end (exclusive) in code points.

    Kinds are email, ip, card and phone, each from left to right, and then
    ``term`` for words that reveal one of those entities anywhere in the
    corpus. Null counts as an empty text. Repeated rows are all returned.
    """
    bound_batches(docs.sparkSession)
    hashed = (F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))

    @F.pandas_udf(f"spans {SPANS}, entities array<string>, words array<string>, bands array<bigint>")
    def entities(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_entities(t) for t in texts], columns=["spans", "entities", "words", "bands"])

    found = written(
        docs.select(*hashed, entities(_text(text_col)).alias("found")).select("id", "text_hash", "found.*"),
        "personal-data",
    )
    likely = written(_likely_terms(found, disclosure, least_docs), "personal-data-terms")
    widest = likely.agg(F.max("most_docs")).first()[0] or 0.0
    texts = docs.select(*hashed, _text(text_col).alias("text"))
    mentions = written(_mentions(texts, WordFilter(likely), widest), "personal-data-mentions")
    spread = mentions.groupBy("term").agg(F.sum("docs").alias("t"))
    # The bitmap lets a few other words pass; the join keeps only the terms themselves.
    revealing = likely.join(spread, "term").where(F.col("t") <= F.col("most_docs")).select("term")
    marked = (
        mentions.where(F.col("start").isNotNull())
        .distinct()
        .join(revealing, "term")
        .groupBy("id", "text_hash")
        .agg(F.array_sort(F.collect_list(F.struct(F.lit(TERM).alias("kind"), "start", "end"))).alias("terms"))
    )
    same = found["id"].eqNullSafe(marked["id"]) & (found["text_hash"] == marked["text_hash"])
    spans = F.concat("spans", F.coalesce("terms", F.array().cast(SPANS)))
    return found.join(marked, same, "left").select(found["id"], found["text_hash"], spans.alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with each entity in the texts replaced by its kind and each revealing word by ``[TERM]``.

    Every row and column stays; null texts stay null. See ``personal_spans``.
    """

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def own(text: str | None, found: list) -> str | None:
            out, done = [], 0
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in found):
                if end > done:  # spans of two kinds can overlap
                    out += [text[done:start], f"[{kind.upper()}]"] if start >= done else []
                    done = end
            return text if text is None or not out else "".join(out) + text[done:]

        return pd.Series([own(t, s) for t, s in zip(texts, spans)], dtype=object)

    spans = (
        personal_spans(docs, id_col, text_col, **options)
        .where(F.size("spans") > 0)
        .dropDuplicates(["id", "text_hash"])
    )
    same = docs[id_col].eqNullSafe(spans["id"]) & (F.xxhash64(docs[text_col]) == spans["text_hash"])
    clean = replaced(docs[text_col], F.coalesce(spans["spans"], F.array().cast(SPANS)))
    columns = [clean.alias(c) if c == text_col else docs[f"`{c}`"] for c in docs.columns]
    return docs.join(spans, same, "left").select(*columns)


def span_report(spans: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the addresses and numbers found, and all spans as text."""
    by_form = F.filter("spans", lambda s: s["kind"] != TERM)
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS]
    return spans.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(_listed(by_form), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def document_personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return span_report(personal_spans(table(spark, data_dir, "documents")))
