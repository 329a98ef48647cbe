"""Bounded choice of labelled rows to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTS = 256


def first_per_label(rows: DataFrame, label: str, count: int) -> DataFrame:
    """(doc_id, label): at most ``count`` rows of each label, those whose ids hash lowest.

    Each label is ranked in parts first, so one task sees at most ``count`` rows of every part,
    however many rows carry the label.
    """
    chosen = rows.select("doc_id", label).distinct().withColumn("part", F.pmod(F.xxhash64(F.lit(label), "doc_id"), F.lit(_PARTS)))
    for keys in ([label, "part"], [label]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("n", rank).where(F.col("n") <= count)
    return chosen.select("doc_id", label)


def texts_of(chosen: DataFrame, docs: DataFrame, label: str) -> DataFrame:
    """(doc_id, label, text): one text for each chosen row, the smallest where rows of ``docs`` repeat an id.

    ``chosen`` is small, so it is sent to the texts and only theirs are moved.
    """
    found = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", label).agg(F.min("text").alias("text"))
