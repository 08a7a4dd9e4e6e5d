"""A training corpus from raw documents: five stages, each over all that the stage before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import language_id, mixing, packing, personal_data, simhash
from eventide.llm.storage import unused_name, written


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language, found where none is given; texts without any letter go.

    Where no document is labelled there is nothing to learn from, and all
    keep the language they have.
    """
    readable = docs.where(language_id.has_letters())
    model = language_id.learn_languages(docs)
    if not model.languages:
        return readable
    found = language_id.identify_languages(readable, model)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select([f"`{c}`" for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A row is known by its id and text together, so null and shared ids cost
    no text. Rows without an id come last.
    """
    key = unused_name(docs, "row key")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn(key, row)
    groups = simhash.near_duplicate_groups(keyed, id_col=key, shingle_words=3, max_distance=2)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(kept.hint("merge"), key, "left_semi").dropDuplicates([key]).drop(key)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.sanitise(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, in blocks that hold each source's share."""
    return mixing.mixed(docs)


def packed_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all texts by training sequence, within the blocks; a repeated document never meets itself."""
    return packing.pack(docs, cluster=F.col("doc_id"))


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("mixing", mixed_by_source),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
