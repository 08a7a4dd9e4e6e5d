import numpy as np
import pytest

from eventide.llm.vector_search import exact_top_k


@pytest.mark.parametrize("scale,spread", [(256, 1.0), (256, 1e6), (256, 1e7)])
def test_best_matches_equal_a_full_ranking(spark, scale, spread):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.standard_normal((90, 6)), 1) * spread  # rounding makes many equal scores
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(200, None, "x"), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (202, [float("inf")] * 6, "x"), (None, [1.0] * 6, "x"), (3, vectors[3].tolist(), "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found: dict = {}
    for r in exact_top_k(frame, "vec_id % 10 = 0", k=4, scale=scale, shard_rows=25).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = [[int(np.floor(scale * x)) for x in v] for v in vectors]
    for q in range(0, 90, 10):
        exact = {c: sum(a * b for a, b in zip(whole[q], whole[c])) for c in range(90) if c != q}
        scores = sorted((-min(max(s, -(2**63)), 2**63 - 1), c) for c, s in exact.items())
        assert found.pop(q) == [(i + 1, c, -s) for i, (s, c) in enumerate(scores[:4])]
    assert not found


def test_few_or_no_candidates(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, -1.0]), (10, [5.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = exact_top_k(frame, "vec_id % 10 = 0", scale=1).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1)]  # the vector of another length has no candidates
    assert exact_top_k(frame.limit(0), "true").collect() == []
