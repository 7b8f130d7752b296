"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, base_dir) and returns the documents that go on,
with the columns of the ``documents`` table; the last one adds where each
document is stored. ``run`` writes every stage's result as Parquet in the shared
checkpoint folder, so a stage that fails starts again from the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkloom.llm.decontamination import without_benchmark_items
from sparkloom.llm.language import UNDETERMINED, fit_language_filter, identify_languages
from sparkloom.llm.mixing import mixed_documents
from sparkloom.llm.near_duplicates import without_near_duplicates
from sparkloom.llm.sharding import shard_records
from sparkloom.session import scratch_path
from sparkloom.sources.tables import read_table

# Least share of a text's n-grams that its language must explain.
LEAST_LANGUAGE_SCORE = 0.2
SHARDS = 24


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without letters and those that no language explains, null and empty ones included.

    Where no document names its language there is none to compare with, and every text with letters stays.
    """
    model = fit_language_filter(docs)
    if not model.languages:
        return docs.where(docs.text.rlike(r"\p{L}"))
    guessed = identify_languages(docs, model)
    return guessed.where((guessed.lang_pred != UNDETERMINED) & (guessed.lang_score >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_benchmark_items(docs, read_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source's texts up to its target, some twice and some in part."""
    return mixed_documents(docs)


def store_in_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the shard of near-equal bytes that holds each document, and its place there."""
    return shard_records(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("mixing", mix_sources),
    ("sharding", store_in_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
