"""Corpus jobs by name: each reads tables under ``root`` and returns its result.

The folder with public tokenizers is named by the ``TOKENIZER_DIR`` environment
variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import near_duplicates as near_dup
from marketlake.llm import (credentials, decontamination, language_id, line_dedup, packing, quality_model, quality_rules,
                            substring_dedup, token_counts, vector_clusters, vector_codes)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens, as few as can be found."""
    packed = packing.packed_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in every document, linking the parts of a credential."""
    return credentials.secret_digest(_table(spark, root, "documents"))


def measure_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Find benchmark passages in every document."""
    return decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and apply the quality rules to it."""
    return quality_rules.quality_verdicts(_table(spark, root, "documents"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Count words and tokens of every document under a unigram piece model."""
    return token_counts.token_counts(
        _table(spark, root, "documents"), token_counts.piece_scores(_tokenizer("piece_bpe_32k.model")))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Learn quality from labelled documents and score every document."""
    return quality_model.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs more than once in the corpus."""
    return substring_dedup.repeat_digest(_table(spark, root, "documents"))


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Find lines that repeat or nearly repeat an earlier line of the corpus."""
    return line_dedup.line_summary(_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 85 % similar."""
    return near_dup.near_duplicate_groups(_table(spark, root, "documents"), width=3, percent=85)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Learn languages from labelled documents and name that of every document."""
    return language_id.document_languages(_table(spark, root, "documents"))


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Fit codebooks to all embeddings and code every one in eight bytes."""
    return vector_codes.compressed_vectors(_table(spark, root, "embeddings"))


def cluster_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Group all embeddings around eight centroids."""
    return vector_clusters.clustered_vectors(_table(spark, root, "embeddings"))
