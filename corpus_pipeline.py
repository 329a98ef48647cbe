"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, source_dir). Its result is written as Parquet and
read again as the next stage's documents, so a lost executor repeats one stage at most. A stage
therefore begins by deleting the tables that the one before it worked with.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import decontamination, exact_dedup, language_id, packing, simhash_dedup
from staylens.session import drop_stages, ensure_checkpoint_dir, recorded_stages
from staylens.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[str] = []


def _stage(function: Stage) -> Stage:
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        drop_stages(spark, _left_over)
        with recorded_stages() as made:
            result = function(spark, docs, source_dir)
        _left_over.extend(made)
        return result

    return run_stage


@_stage
def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents whose language can be told, and note it where it wasn't known."""
    return language_id.drop_undetermined(docs)


@_stage
def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


@_stage
def distinct_contents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


@_stage
def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


@_stage
def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turn the remaining documents into training sequences of token ids."""
    return packing.packed_sequences(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark leaks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the sequences."""
    docs = read_table(spark, source_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    drop_stages(spark, _left_over)
    return docs
