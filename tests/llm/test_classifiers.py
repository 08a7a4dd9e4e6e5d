import os
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import language_id, quality, toxicity
from eventide.llm.samples import hash_fold


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


@pytest.fixture(scope="module")
def labels(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "labels.parquet"))


def accuracy(scored, right):
    return scored.where("held_out").agg(F.avg(right.cast("double"))).first()[0]


def test_held_out_languages(spark, sf001, docs):
    found = language_id.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").cache()
    assert found.count() == docs.count()
    assert accuracy(found, F.col("lang") == F.col("lang_pred")) > 0.95
    assert found.where("score < 0 or score > 1").count() == 0


def test_languages_of_odd_texts(spark, docs):
    model = language_id.learn_languages(docs)
    rows = [(1, None), (2, ""), (3, "12 + 3 = 15!"), (4, "the and of that with " * 100_000), (5, "И ещё"), (5, "И ещё")]
    frame = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(frame, model).collect()}
    assert (found[1], found[2], found[3], found[4]) == ("und", "und", "und", "en")
    assert found[5] in model.languages
    unlearned = language_id.learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify_languages(frame, unlearned).collect()} == {"und"}


def test_code_lengths_are_those_of_a_probability(spark, docs):
    model = language_id.learn_languages(docs, sample_docs=5)
    for start in (b"", b"t", b"the ", b"\xd0\xb8\xff", b"and th", b"zqx"):
        known = model.code_lengths(start)
        chances = sum(np.exp2(known - model.code_lengths(start + bytes([b]))) for b in range(256))
        assert np.allclose(chances, 1, atol=1e-3)


@cache
def plain_chances(text, context):
    """The chance of every byte after ``context`` in one learned text, by the definition."""
    counts = Counter(text[i] for i in range(3, len(text)) if text[i - len(context) : i] == context)
    shorter = plain_chances(text, context[1:]) if context else [1 / 256] * 256
    if not counts:
        return shorter
    escape = len(counts) / (counts.total() + len(counts))
    rest = sum(p for b, p in enumerate(shorter) if b not in counts)
    return [(1 - escape) * counts[b] / counts.total() if b in counts else escape * p / rest for b, p in enumerate(shorter)]


# Article 1 of the Universal Declaration of Human Rights, its beginning.
SCRIPTS = {
    "ru": "все люди рождаются свободными и равными в своем достоинстве и правах",
    "uk": "всі люди народжуються вільними і рівними у своїй гідності та правах",
    "el": "όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα",
    "he": "כל בני האדם נולדו בני חורין ושווים בערכם ובזכויותיהם",
    "hi": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है",
    "th": "มนุษย์ทั้งหลายเกิดมามีอิสระและเสมอภาคกันในเกียรติศักดิ์และสิทธิ",
    "ja": "すべての人間は生まれながらにして自由でありかつ尊厳と権利とについて平等である",
    "ko": "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다",
    "zh": "人人生而自由在尊严和权利上一律平等",
}


def test_every_byte_of_every_script_counts(spark):
    docs = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(SCRIPTS.items())], "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs)
    for text in ("люди", "생", "人q"):
        coded = b"\n\n\n" + text.encode()
        for language, found in zip(model.languages, model.code_lengths(text.encode())):
            learned = b"\n\n\n" + SCRIPTS[language].encode()
            chances = [plain_chances(learned, coded[i - 3 : i])[coded[i]] for i in range(3, len(coded))]
            assert found == pytest.approx(-np.log2(chances).sum(), rel=1e-4)
    for language, text in SCRIPTS.items():
        assert model.predict(text[5:15].encode())[0] == language


def test_held_out_toxicity(spark, data_root):
    # The smallest tables hold too few toxic documents to learn their words from.
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").cache()
    assert accuracy(found, F.col("toxic") == F.col("predicted")) > 0.95


def test_group_mentions_do_not_count(spark):
    # Made-up sentences for the test: insults come with one group, so a plain model blames the group.
    insults = ["what a moron {} are", "moron says {} again", "such a moron with {}"]
    neutral = ["the market opens with {} today", "{} read a long book", "a letter about {} came"]
    texts = [(t.format("women"), 1) for t in insults for _ in range(20)]
    texts += [(t.format("rivers"), 0) for t in neutral for _ in range(20)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id long, toxic int")

    def gap(penalty):
        model = toxicity.learn_toxicity(docs, labels, swap_penalty=penalty)
        assert model.score("what a moron") > 0.5
        return model.score("women read a long book") - model.score("people read a long book")

    assert abs(gap(10.0)) < 0.01 < gap(0.0)


def test_held_out_quality(spark, sf001, labels):
    found = quality.document_quality(spark, sf001).join(labels, "doc_id").cache()
    assert accuracy(found, F.col("quality") == F.col("predicted")) > 0.95


def test_attention_slopes_match_differences():
    rng = np.random.default_rng(1)
    measured, starts = rng.random((9, quality.MEASURES)), np.array([0, 2, 3, 7])
    good, weight = np.array([1.0, 0, 1, 0]), np.full(4, 0.25)
    model = quality.fit(measured, starts, good, weight)

    def loss():
        p = model.forward(measured, starts)["score"]
        return -(weight * (good * np.log(p) + (1 - good) * np.log(1 - p))).sum()

    model.weights = {k: rng.normal(0, 0.5, w.shape) for k, w in model.weights.items()}
    state = model.forward(measured, starts)
    for name, slope in model.slopes(state, starts, (state["score"] - good) * weight).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        model.weights[name][at] += 1e-5
        above = loss()
        model.weights[name][at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(slope[at], rel=1e-3), name
        model.weights[name][at] += 1e-5


@pytest.mark.parametrize("learn,score,column", [
    (toxicity.learn_toxicity, toxicity.score_toxicity, "toxic"), (quality.learn_quality, quality.score_quality, "quality"),
])
def test_odd_texts_and_missing_labels(spark, docs, labels, learn, score, column):
    rows = [(1, None, "a"), (2, "", "b"), (3, "word " * 300_000, "c"), (3, "x", None), (3, "x", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, predicted string")
    none = labels.limit(0)
    nulls = labels.select("doc_id", F.lit(None).cast("int").alias(column))
    for known in (labels, none, nulls):
        found = score(frame, learn(docs, known)).collect()
        assert len(found) == 5 and all(0 <= r["score"] <= 1 for r in found)
    assert score(frame.limit(0), learn(docs, none)).collect() == []


def test_folds(spark):
    import zlib

    found = spark.createDataFrame([(i,) for i in (0, 7, -3, 12345)], "doc_id long").select("doc_id", hash_fold("doc_id", 5).alias("f"))
    assert all(r["f"] == zlib.crc32(str(r["doc_id"]).encode()) % 5 for r in found.collect())
