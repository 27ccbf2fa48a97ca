"""The corpus operators applied to the tables of a folder.

Every job has the form ``job(spark, tables_dir) -> DataFrame`` and covers its
whole table. Jobs that need a tokenizer read its file from ``tokenizer_dir``,
by default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats.llm import (decontamination, line_templates, outliers, repeated_text, segmentation, sharding, simhash, surrogates,
                          token_counts, toxicity)
from airstats.llm.shared import load, text_or_empty

SHARDS = 24
TOKEN_LIMIT = 4096
TOKENIZER = "piece_bpe_32k.model"


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels outside the held-out fifth."""
    documents = load(spark, tables_dir, "documents")
    model = toxicity.fit(documents, load(spark, tables_dir, "labels"))
    return toxicity.score(documents, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of SHARDS equal ones, its place there, and its shard if there were one more."""
    key, one_more = F.col("doc_id"), [1.0] * (SHARDS + 1)
    rows = load(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text_or_empty()) + 8).cast("long").alias("size"), F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of(key, one_more[1:]).alias("shard"), sharding.shard_of(key, one_more).alias("grown_shard"))
    return sharding.number_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds TOKEN_LIMIT tokens."""
    counted = token_counts.count_tokens(load(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that recur across documents, and how many went."""
    return line_templates.drop_recurring_lines(load(spark, tables_dir, "documents"), "lines_dropped").select("doc_id", "text", "lines_dropped")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return outliers.judge(load(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def documents_without_personal_data(spark: SparkSession, tables_dir: str, key: str = "change-me") -> DataFrame:
    """Every document's text with personal data replaced, and how many entities were; give a secret key of your own."""
    return surrogates.replace_entities(load(spark, tables_dir, "documents"), key, "entities_replaced").select(
        "doc_id", "text", "entities_replaced")


def _benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "benchmark").select("item_id", *decontamination.question_and_answer(F.col("text")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.find_items(load(spark, tables_dir, "documents"), _benchmark_items(spark, tables_dir))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's best segmentation into pieces and the next best ones."""
    return segmentation.encode(load(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, in hexadecimal, and the smallest id in its group."""
    return simhash.near_duplicates(load(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document's text occurs elsewhere too, and a digest of the rest."""
    cleaned = repeated_text.remove_repeated(load(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


# Stages of a corpus pipeline: each takes the documents that the stage before it kept.

def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that aren't toxic, by a model of the folder's labels."""
    model = toxicity.fit(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(documents, model)


def drop_recurring_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that recur across them; ``n_chars`` follows the text."""
    return line_templates.drop_recurring_lines(documents).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontamination.drop_contaminated(documents, _benchmark_items(spark, tables_dir))


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, ready for training."""
    return segmentation.encode(documents, tokenizer_file())
