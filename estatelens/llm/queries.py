"""The corpus operators applied to whole tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from estatelens.llm import (
    decontamination,
    fill_middle,
    mixing,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secret_ledger,
    sharding,
    url_filter,
)
from estatelens.session import fresh_work_path, table_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard among eight, its slot there, and its shard among nine."""
    return sharding.shard_digest(_table(spark, sf_dir, "documents"), 8)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score."""
    return quality_classifier.quality_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to crawl each page's URL."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, or a long passage of it."""
    return decontamination.benchmark_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 3-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), width=3, percent=85)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One epoch of documents, sources weighted by the square root of their size."""
    return mixing.replicated(_table(spark, sf_dir, "documents")).select("row.*", "copy", "position")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    return secret_ledger.secret_digest(_table(spark, sf_dir, "documents"), fresh_work_path(spark, "ledger"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, sf_dir, "documents"))


def filled_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle string, half of them suffix first."""
    return fill_middle.fill_in_middle_digest(_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' tokens in sequences of 1024; TOKENIZER_DIR names the folder of the vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packing_digest(_table(spark, sf_dir, "documents"), vocabulary)
