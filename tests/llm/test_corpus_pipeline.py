"""All texts here are made up for the tests."""

import random
from collections import defaultdict

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_null_and_shared_ids_cost_no_text(spark):
    copied = "the quick brown fox jumps over the lazy dog again and again"
    rows = [
        (None, "a text without an id that nobody else wrote"), (None, "another one of which there is no copy at all"),
        (7, "two different texts share this number by mistake"), (7, "so both of them have to stay in the corpus"),
        (3, copied), (5, copied.upper()), (3, copied), (None, copied), (7, copied),
        (None, "copies without any id leave one"), (None, "copies without any id leave one"), (9, None), (8, ""),
    ]
    docs = spark.createDataFrame([(*r, "en") for r in rows], SCHEMA)
    found = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    expected = [*rows[:5], rows[9], rows[12]]
    assert sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_documents_without_labels_stay(spark):
    rows = [(1, "a text", None), (2, "ещё один", None), (3, "12 + 3", None), (4, None, None), (None, "the last", "en")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = corpus_pipeline.with_language(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)


def test_known_languages_are_kept(spark):
    rows = [(i, "the house of the people and the words of the day", "en") for i in range(20)]
    rows += [(50 + i, "das Haus der Leute und die Worte von dem Tag", "de") for i in range(20)]
    rows += [(90, "the words of the house", None), (91, "the words of the people", "de")]
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.with_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert (found[90], found[91], len(found)) == ("en", "de", 42)


def test_all_stages_together(spark, tmp_path):
    """Clean texts come out whole, copies once, numbers replaced, and every sequence within its length."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 400))) for _ in range(120)] + [" ".join(rng.choices(words, k=6000))]
    rows = [(i, t, "en", "large" if i % 4 else "small", len(t), "x") for i, t in enumerate(texts)]
    rows += [(200 + i, texts[3], "en", "large", len(texts[3]), "x") for i in range(40)]
    rows += [(300, "call +1 555 0100 99 " + texts[7][::-1], None, "small", 9, "x"), (301, None, "en", None, None, None), (302, "", "en", "small", 0, "x")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, `row key` string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = defaultdict(set)
    held = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r["doc_id"]].add((r["piece"], r["text"]))
        held[r["sequence"]].append((r["offset"], r["length"], r["doc_id"]))
    corpus = {i: "".join(t for _, t in sorted(p)) for i, p in pieces.items()}
    assert corpus == {i: t for i, t in enumerate(texts)} | {300: "call [PHONE] " + texts[7][::-1]}
    for members in held.values():
        assert sum(length for _, length, _ in members) <= 8192 and len({d for *_, d in members}) == len(members)


def test_stages_of_an_empty_corpus(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
