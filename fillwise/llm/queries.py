"""Corpus jobs over a folder of tables, with the parameters used in production.

Each takes ``(spark, data_dir)``, reads the whole of its tables and returns one row per
document (packing: per piece) with digests by which two runs are compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.llm import decontamination, near_duplicates, packing, passages, personal_data, quality, secrets, sharding, token_files, toxicity
from fillwise.llm.common import read_documents
from fillwise.session import fresh_dir


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _span_report(found: DataFrame, base: list[str]) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans."""

    def of(kinds: list[str]) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(kinds))

    counts = [F.size(of([kind])).cast("bigint").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_joined(of(base)), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return _span_report(secrets.find_secrets(read_documents(spark, data_dir)), [r.kind for r in secrets.BASE_RULES])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    return near_duplicates.group_near_duplicates(read_documents(spark, data_dir), shingle=3, radius=2)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_documents(spark, data_dir)
    return _span_report(personal_data.find_personal_data(docs, *personal_data.train_redaction(docs)), ["email", "ip", "card", "phone"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, by a network trained outside the held-out fifth."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    params = toxicity.train_toxicity(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, params)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that an earlier one has."""
    return passages.remove_repeated_passages(read_documents(spark, data_dir), with_text=False).drop("kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), word_tokenizer())


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written to token files and read back: place, length and checksum of each."""
    path = f"{fresh_dir(spark, 'token-files')}/files"
    token_files.write_token_files(read_documents(spark, data_dir), path, word_tokenizer())
    read = token_files.token_offsets(token_files.read_token_files(spark, path, with_ids=False))
    return read.select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it stays."""
    return quality.filter_quality(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 16, its slot there, and its shard among 17."""
    dealt = sharding.shard_documents(read_documents(spark, data_dir), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
