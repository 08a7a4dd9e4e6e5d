"""All words here are made up for the tests."""

import random
from collections import Counter

from eventide.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts, dominance=2):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(os, key=lambda o: (-counts[o], o)) for w, os in near.items() if os}
    form = {w: f for w, f in best.items() if counts[f] >= dominance * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcéÿ", k=rng.randint(5, 7))) for _ in range(400)}
    words |= {"abcab" + "c" * i for i in range(60)}
    counts = {w: rng.choice([3, 4, 7, 9, 20, 20, 90]) for w in words}
    rows = [*counts.items(), ("abcd", 50), ("seldom", 2), (None, 9)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    assert {tuple(r) for r in found.collect()} == expected(counts)


def test_chains_of_forms_lead_to_one_root(spark):
    chain = [("letter" + "s" * i, 3 * 2 ** (20 - i)) for i in range(20)]
    found = spelling.spelling_variants(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r["root"] for r in found} == {"letter"} and len(found) == 20


def test_word_counts_of_whole_texts(spark):
    texts = ["Été été ÉTÉ x1y", None, "", "Ab-ab aB×ab", "word " * 300_000 + "Last", "Ab-ab aB×ab"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    wanted = Counter({"Été": 1, "été": 1, "ÉtÉ": 1, "x": 1, "y": 1, "ab": 2, "ab×ab": 2, "word": 300_000, "last": 1})
    wanted["ab"] += 2
    assert dict(spelling.word_counts(docs).collect()) == wanted


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(spelling.word_counts(docs)).collect() == []
