"""Jobs over a folder of corpus tables; each takes a session and the folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import (
    decontamination,
    exact_dedup,
    language_id,
    packing,
    quality,
    simhash_dedup,
    substring_dedup,
    token_counts,
    url_filter,
    warc,
)
from staylens.session import ensure_checkpoint_dir
from staylens.sources.tables import read_table

# Hosts and paths that are decided by hand; the longest fitting rule wins.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the place and size of each overlap."""
    return decontamination.benchmark_overlaps(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, source_dir, "documents"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which row of each set of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document piece in the training sequences."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.predict_languages(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def archived_pages(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write all pages as WARC files and list the records that the archives hold."""
    target = target or f"{ensure_checkpoint_dir(spark)}/archives-{uuid4().hex}"
    warc.write_archives(read_table(spark, source_dir, "pages"), target)
    return warc.read_archives(spark, target)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by similar URLs."""
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return substring_dedup.remove_repeats(read_table(spark, source_dir, "documents"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"))
