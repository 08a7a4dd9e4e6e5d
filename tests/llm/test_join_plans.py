"""Joins of tables that both grow with the input never collect one of them on the driver."""

import pytest

import corpus_pipeline
from eventide.llm import components, simhash, spelling
from eventide.llm.storage import written


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def prints(spark):
    """Few compressed bytes, which Spark would take for a table to broadcast."""
    return written(spark.range(2000).selectExpr("id as doc_id", "xxhash64(id) as fp"), "test-prints")


def test_fingerprints_meet_without_a_broadcast(prints):
    plan = _plan(simhash.fingerprint_links(prints))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_component_rounds_need_no_broadcast(prints):
    links = prints.selectExpr("doc_id + 1 as high", "doc_id as low")
    for step in (components._to_larger, components._to_smaller):
        plan = _plan(step(links))
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_words_meet_without_a_broadcast(prints):
    words = written(prints.selectExpr("hex(fp) as word", "doc_id as n"), "test-words")
    plan = _plan(spelling.near_words(words))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_kept_documents_are_found_without_a_broadcast(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "concat('made up text number ', id) as text")
    assert "BroadcastHashJoin" not in _plan(corpus_pipeline.without_near_duplicates(spark, docs, ""))
