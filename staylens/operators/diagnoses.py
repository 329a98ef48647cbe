"""Primary diagnosis of each stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def primary_rows(diagnoses: DataFrame) -> DataFrame:
    """Per encounter: the number of distinct primary rows and, when it is one,
    that row's code and description.

    Equal rows share a rank among the rows of their stay, so the largest rank is the
    number of distinct rows. The rank, the per-stay aggregate and a later join on the
    stay id share one shuffle and one sort. A hot diagnosis code does not matter here:
    the key is the stay.
    """
    others = [c for c in diagnoses.columns if c != "encounter_id"]
    rank = F.dense_rank().over(Window.partitionBy("encounter_id").orderBy(*others))
    grouped = diagnoses.where(F.col("is_primary")).withColumn("_rank", rank).groupBy("encounter_id").agg(
        F.max("_rank").cast("long").alias("primary_rows"),
        F.max("icd10_code").alias("_code"),
        F.max("diagnosis_description").alias("_desc"),
    )
    single = F.col("primary_rows") == 1
    return grouped.select(
        "encounter_id",
        "primary_rows",
        F.when(single, F.col("_code")).alias("icd10_code"),
        F.when(single, F.col("_desc")).alias("diagnosis_description"),
    )


def attach_primary_diagnosis(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Left-join each stay to its primary diagnosis; a stay never fans out."""
    joined = stays.join(primary_rows(diagnoses), "encounter_id", "left")
    return joined.withColumn("primary_rows", F.coalesce(F.col("primary_rows"), F.lit(0)).cast("long"))


def primary_diagnosis(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    return attach_primary_diagnosis(stays.select("encounter_id"), diagnoses).select(
        "encounter_id", "primary_rows", "icd10_code", "diagnosis_description"
    )
