import math
import random
import re

import numpy as np
import pytest
import xxhash

from eventide.llm import simhash
from eventide.llm.components import connected_components
from eventide.llm.vector_dedup import hash_plan, near_duplicate_vectors


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    rows = [*links, (500, 500), (None, 3), (4, None)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    nodes = {n for link in links if link[0] != link[1] for n in link}
    assert found == roots(nodes, links)


def test_components_of_an_empty_graph(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def plain_fingerprint(text, width=3):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(spark, monkeypatch):
    long = " ".join(f"w{i % 97}é" for i in range(5000))
    texts = [None, "", " \t\n", "One", "one TWO", "A b c d", "Ä ä ÄB c\x0bd", "a\x85b c d e", long]
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 100)  # blocks far shorter than the longest text
    for text in texts:
        found = simhash.fingerprint(None if text is None else text.encode(), 3) % 2**64
        assert found == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_fingerprint_links_match_all_pairs(spark, distance):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 1, 3, 7, 2**63]
    for _ in range(30):
        values.append(rng.getrandbits(64))
        for _ in range(rng.randrange(6)):  # chains of values that differ in one to three bits
            values.append(values[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 4))))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in [*signed, *signed[:9]]], "fp long")
    found = [(r["a"], r["b"]) for r in simhash.fingerprint_links(prints, distance).collect()]
    apart = {(a, b): bin((a ^ b) & (2**64 - 1)).count("1") for a in signed for b in signed}
    assert all(0 < apart[link] <= distance for link in found)
    expected = [link for link, bits in apart.items() if 0 < bits <= distance]
    assert roots(signed, found) == roots(signed, expected)


def test_larger_distances_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.fingerprint_links(spark.createDataFrame([(1,)], "fp long"), 3)


def test_document_groups_with_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(5, text, 1), (2, text.upper(), 2), (9, "something else entirely here", 3), (7, None, 4), (8, "", 5), (8, "", 5), (None, text, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted(((r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()), key=str)
    assert found == [(2, 2), (5, 2), (7, 7), (8, 7), (8, 7), (9, 9), (None, 2)]
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_vector_links_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = [centres[i % 12] + 0.04 * rng.standard_normal(16) for i in range(150)]
    vectors += [vectors[0]] * 3 + list(rng.standard_normal((40, 16)) * 1e200)
    labels = [i % 2 for i in range(len(vectors))]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[1].tolist(), None), (904, [], 1), (905, [1.0, None], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(frame, block_rows=block_rows).collect()}
    unit = np.array([v / np.abs(v).max() for v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(linked, False)
    parts = roots(range(len(vectors)), list(zip(*np.nonzero(linked))))
    expected = {i: (int(linked[i].sum()), parts[i], parts[i] == i) for i in range(len(vectors))}
    assert found == expected | {i: (0, i, True) for i in range(900, 906)}


def test_vectors_of_tables_with_other_columns(spark):
    rows = [(1, [1.0, 0.0], 3, "x", 9), (2, [1.0, 0.01], 3, "x", 9), (3, [1.0, 0.0], 4, None, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string, bucket int")
    found = sorted(tuple(r) for r in near_duplicate_vectors(vectors).collect())
    assert found == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert near_duplicate_vectors(vectors.limit(0)).collect() == []


def test_hashes_grow_with_the_table():
    assert hash_plan(1000, 0.98) == (16, 20)
    bits, tables = hash_plan(10**10, 0.98)
    assert 10**10 / 2**bits <= 64 and (1 - (1 - math.acos(0.98) / math.pi) ** bits) ** tables <= 0.0002
    assert hash_plan(10, 1.0) == (16, 1)
