"""Text-collection jobs taking (spark, base_dir): read the tables and run one operator on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm.byte_shards import byte_sequences
from sparkloom.llm.decontamination import benchmark_matches
from sparkloom.llm.exam_items import whole_word_matches
from sparkloom.llm.fingerprints import fingerprint_groups
from sparkloom.llm.html_text import extract_main_text, fit_node_model
from sparkloom.llm.language import fit_language_filter, identify_languages
from sparkloom.llm.learning import held_out
from sparkloom.llm.lexical_search import best_documents
from sparkloom.llm.mixing import mix_plan
from sparkloom.llm.near_duplicates import near_duplicate_groups
from sparkloom.llm.quality import judge_quality
from sparkloom.llm.sharding import shard_records
from sparkloom.llm.toxicity import fit_toxicity, score_toxicity
from sparkloom.llm.training_order import in_training_order, read_ranks, stored_in_order, token_sequences
from sparkloom.llm.url_rules import UNWANTED_PATTERNS, judge_urls, pattern_rules, site_rules
from sparkloom.session import scratch_path
from sparkloom.sources.tables import read_table

# Sites that the collection takes or leaves; the longest one that fits a page decides.
SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/")]
SHARDS = 24
ORDER_KEY = 2024


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and which one of each group to keep."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_language_filter(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    model = fit_toxicity(labels, docs)
    score = F.col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return judge_quality(read_table(spark, base_dir, "documents"))


def document_benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or with a few edits."""
    return benchmark_matches(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path and verdict of every page's url."""
    rules = site_rules(spark, SITE_RULES).union(pattern_rules(spark, UNWANTED_PATTERNS))
    return judge_urls(read_table(spark, base_dir, "pages"), rules)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard of every document, and its place there; shards have near-equal bytes.

    The map from virtual slots to shards stays in a new folder ``slot-maps-...``
    in the shared checkpoint folder, for a later rebalancing to start from.
    """
    return shard_records(read_table(spark, base_dir, "documents"), SHARDS, scratch_path(spark, "slot-maps")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix of all sources takes of every document."""
    return mix_plan(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, base_dir, "pages")
    return extract_main_text(pages, fit_node_model(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_training_order(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token sequences of all documents in training order, as read from the shard files.

    The files are written to a new folder ``training-order-...`` in the shared
    checkpoint folder and stay there for training to read.
    ``tokenizer`` is a file of token ranks; by default the byte-level one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ordered = in_training_order(token_sequences(read_table(spark, base_dir, "documents"), ranks), ORDER_KEY)
    return stored_in_order(ordered, scratch_path(spark, "training-order"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, and the group that close fingerprints link it to."""
    return fingerprint_groups(read_table(spark, base_dir, "documents"))


def training_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of all texts in one shuffled order over 16 shards, for models that read bytes.

    The shards stay in a new folder ``training-bytes-...`` in the shared checkpoint folder.
    """
    return byte_sequences(read_table(spark, base_dir, "documents"), scratch_path(spark, "training-bytes"), ORDER_KEY)


def exam_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exam items that occur in collected texts as whole words, with the fewest edits."""
    return whole_word_matches(read_table(spark, base_dir, "exam_texts"), read_table(spark, base_dir, "exam_items"))
