"""Word counting over text lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_k
from eventide.operators.scan import prefix_scan, running_count
from eventide.operators.words import tokenize, word_counts
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.jobs import start_word_counts
from eventide.streaming.upsert import read_upsert_table, run_bounded


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text line table."""
    return read_table(spark, data_dir, "text_lines")


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count`` over all lines."""
    return word_counts(tokenize(lines(spark, data_dir)))


def stream_word_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word occurrence (by line ``seq`` then position), the word's count so far."""
    words = tokenize(lines(spark, data_dir), keep=("seq",))
    out = prefix_scan(words, ["seq", "pos"], [running_count("count")], keys=["word"])
    return out.select("seq", F.col("pos").cast("int"), "word", F.col("count").cast("bigint"))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words, ties to the smaller word."""
    counts = batch_word_count(spark, data_dir).where(F.col("word") != "")
    ranked = top_k(counts, [F.col("count").desc(), F.col("word")], k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def stream_word_count(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Word counts maintained by a stream over the lines, read back from the keyed table it upserts."""

    base = table or work_dir(spark, "word_counts")
    stream = stream_table(spark, data_dir, "text_lines").select("value")
    run_bounded(start_word_counts(stream, f"{base}/table", f"{base}/checkpoint"))
    return read_upsert_table(spark, f"{base}/table", ["word"]).select("word", "count")
