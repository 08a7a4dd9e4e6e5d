import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import mixing, packing
from eventide.llm.token_files import document_token_counts

SCHEMA = "doc_id long, text string, source string, tokens string"


def documents(spark):
    sizes = {"large": 400, "middle": 90, "small": 30, None: 12}
    rows = [(s, n) for s, count in sizes.items() for n in range(count)]
    return spark.createDataFrame([(i, "w " * (1 + n % 7), s, "x") for i, (s, n) in enumerate(rows)], SCHEMA)


def test_mixture_meets_the_repetition_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ORDERED_DOCS", 50)
    docs = documents(spark)
    plan = mixing.mixture_plan(docs, most_repeats=3.0, block_tokens=200).collect()
    size, own, weight = Counter(), Counter(), {}
    for r in docs.collect():
        own[r["source"]] += len(r["text"]) // 2 + 1
    blocks = defaultdict(Counter)
    for r in plan:
        size[r["source"]] += r["tokens"]
        weight[r["source"]] = r["weight"]
        blocks[r["block"]][r["source"]] += r["tokens"]
    assert len({(r["doc_id"], r["repeat"]) for r in plan}) == len(plan)
    assert {r["doc_id"] for r in plan} == set(range(532))
    assert size[None] / own[None] == pytest.approx(3.0, rel=0.1) and size["large"] == own["large"]
    assert sum(weight.values()) == pytest.approx(1)
    for source, share in weight.items():
        assert abs(size[source] - share * sum(size.values())) <= 16
        assert all(abs(blocks[b][source] - share * 200) <= 24 for b in range(max(blocks)))


def test_mixture_meets_an_entropy(spark):
    docs = documents(spark).select("source", mixing.word_tokens().alias("tokens"))
    for wanted in (0.9, 1.2):
        weights = [r["weight"] for r in mixing.source_weights(docs, least_entropy=wanted).collect()]
        assert -sum(w * math.log(w) for w in weights) == pytest.approx(wanted, abs=1e-3)
    assert {round(r["weight"], 6) for r in mixing.source_weights(docs, least_entropy=9.0).collect()} == {0.25}


def test_mixed_rows_keep_their_columns(spark):
    docs = documents(spark).union(spark.createDataFrame([(None, None, "small", None)], SCHEMA))
    found = mixing.mixed(docs)
    assert found.columns == docs.columns
    assert found.distinct().count() == docs.count() <= found.count()
    assert mixing.mixed(docs.limit(0)).collect() == []


def test_best_fit_takes_the_tightest_place_without_conflict():
    # Lengths from long to short: the last item fits the second sequence best but has a copy there.
    assert packing.best_fit([6, 5, 4, 3], list("abcd"), [1, 2, 3, 2], 10, 1) == [(0, 0), (1, 0), (0, 6), (2, 0)]
    assert packing.best_fit([6, 5, 4, 3], list("abcd"), [1, 2, 3, 4], 10, 1)[3] == (1, 5)
    assert packing.best_fit([3, 3, 3], ["a"] * 3, [1, 2, 3], 10, 2) == [(0, 0), (0, 3), (1, 0)]


def test_packing_is_a_round_trip(spark):
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("abé 𝄞"), n)) for n in rng.integers(0, 90, 200)] + ["same text"] * 30 + [None, "", "z" * 1000]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 4}", "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = packing.pack(docs, packing.same_text(), capacity=50, group_pieces=64).collect()
    whole, held = defaultdict(list), defaultdict(list)
    for r in found:
        whole[r["doc_id"]].append((r["piece"], r["text"]))
        held[r["sequence"]].append(r)
    assert {i: "".join(t for _, t in sorted(p)) for i, p in whole.items()} == {i: t or "" for i, t in enumerate(texts)}
    for members in held.values():
        spans = sorted((r["offset"], r["offset"] + r["length"]) for r in members)
        assert spans[-1][1] <= 50 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        assert max(Counter(rows[r["doc_id"]][2] for r in members).values()) <= packing.PER_SOURCE
        assert sum(texts[r["doc_id"]] == "same text" for r in members) <= 1
    assert packing.pack(docs.limit(0), F.col("doc_id")).collect() == []


def test_long_texts_are_packed_in_groups_of_bounded_size(spark):
    docs = spark.createDataFrame([(i, "long " * 200, "s", "x") for i in range(10)], SCHEMA)
    found = packing.pack(docs, F.col("doc_id"), capacity=10, group_pieces=50).collect()
    groups = Counter(r["sequence"].rsplit("-", 1)[0] for r in found)
    assert groups.total() == 1000 and max(groups.values()) <= 50


@pytest.mark.parametrize("block_tokens", [1, 7, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block_tokens):
    rng = np.random.default_rng(4)
    streams = {"a": rng.integers(0, 6, 300), "b": np.array([0, 0, 5]), "c": np.full(40, 3), "d": np.array([0]), "e": np.array([], int)}
    files = []
    for name, ids in streams.items():
        path = os.path.join(tmp_path, name)
        ids.astype("<u2").tofile(path)
        files.append((path, os.path.getsize(path)))
    frame = spark.createDataFrame([*files, files[0], (None, 5)], "path string, bytes long")
    found = sorted((os.path.basename(r[0]), *r[1:]) for r in document_token_counts(frame, block_tokens=block_tokens).collect())
    expected = []
    for name, ids in streams.items():
        start = number = 0
        for end in np.flatnonzero(ids == 0):
            expected.append((name, number, start, end - start, True))
            start, number = end + 1, number + 1
        if start < len(ids):
            expected.append((name, number, start, len(ids) - start, False))
    assert found == sorted(expected)
