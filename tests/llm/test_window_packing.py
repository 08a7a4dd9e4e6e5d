"""All texts here are made up for the tests."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventide.llm import window_packing as wp
from eventide.llm.tokens import token_reader, vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_windows(pieces, lengths, window):
    """Every id lies in one piece, and all windows are gapless and full."""
    filled, parts = Counter(), defaultdict(list)
    for item, start, length, number, offset in pieces:
        assert length > 0 and filled[number] == offset
        filled[number] += length
        parts[item].append((start, length))
    for item, length in enumerate(lengths):
        at = 0
        for start, part in sorted(parts[item]):
            assert start == at
            at += part
        assert at == length
    assert all(n == window or n & (n - 1) == 0 and n < window for n in filled.values())
    return filled


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_windows_are_full_and_hold_each_id_once(lengths):
    check_windows(wp.fill_windows(lengths, window=64, steps=16), lengths, 64)


def test_most_documents_stay_whole():
    lengths = np.random.default_rng(5).integers(1, 4096, 3000).tolist()
    pieces = list(wp.fill_windows(lengths))
    filled = check_windows(pieces, lengths, 4096)
    assert sum(length == lengths[item] for item, _, length, _, _ in pieces) > 0.95 * len(lengths)
    assert sum(n < 4096 for n in filled.values()) <= 12


def test_least_squares_against_all_subsets():
    """The best non-negative solution is the best plain solution over one of the subsets of columns."""
    rng = np.random.default_rng(7)
    for _ in range(50):
        a, b = rng.normal(size=(4, 6)), rng.normal(size=4)
        best = np.linalg.norm(b)
        for subset in range(1, 64):
            used = [i for i in range(6) if subset >> i & 1]
            x = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if x.min() >= 0:
                best = min(best, np.linalg.norm(a[:, used] @ x - b))
        x = wp.nonnegative_least_squares(a, b)
        assert x.min() >= 0 and np.linalg.norm(a @ x - b) == pytest.approx(best, abs=1e-6)


def test_ids_are_those_of_the_tokenizer(tokenizer):
    plain, read = Tokenizer.from_file(tokenizer), token_reader(vocabulary(tokenizer))
    for text in ["", " \n ", "Don't stop: 1234 times!", "Σας ΣΑΣ.", "a\x1cb \x85c", "e ́x é", "<|endoftext|>x", "日本語 中文。"]:
        assert np.frombuffer(read(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_documents_can_be_put_together_again(spark, tokenizer):
    texts = ["One short text.", "", None, "long " * 9000, "One short text.", "x" * 5000, "tail"]
    rows = [(i if i != 6 else None, t, 7) for i, t in enumerate(texts)] + [(0, texts[0], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(2)
    found = wp.pack_windows(docs, tokenizer).collect()
    plain = Tokenizer.from_file(tokenizer)
    parts, filled = defaultdict(list), defaultdict(list)
    for r in found:
        parts[r["doc_id"]].append(r)
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text, _ in rows[1:7]:
        ids = b"".join(bytes(p["ids"]) for p in sorted(parts[doc_id], key=lambda p: p["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert {p["doc_tokens"] for p in parts[doc_id]} == {len(ids) // 4}
    assert sum(p["length"] for p in parts[0]) == 2 * parts[0][0]["doc_tokens"]
    for places in filled.values():
        total = 0
        for offset, length in sorted(places):
            assert offset == total
            total += length
        assert total <= 4096 and total & (total - 1) == 0
    assert wp.pack_windows(docs.limit(0), tokenizer).collect() == []
