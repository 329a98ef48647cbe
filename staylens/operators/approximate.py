"""Mergeable sketches for sizing and monitoring at scale.

Sketch aggregates are combined per task before the shuffle, so a facility
holding a third of all stays still sends one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import month_start
from staylens.plans.metrics import top_k

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; small
# groups stay in the sketch's exact list mode.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients(encounters: DataFrame) -> DataFrame:
    rows = encounters.where(F.col("admit_date").isNotNull()).withColumn("admit_month", month_start("admit_date"))
    return rows.groupBy("facility_id", "admit_month").agg(
        F.count(F.lit(1)).alias("stays"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", HLL_LG_K)).cast("long").alias("distinct_patients"),
    )


def approx_los_quantiles(measured: DataFrame) -> DataFrame:
    """Median and 90th percentile of length of stay per department."""
    rows = measured.where(F.col("length_of_stay_days").isNotNull())
    q = F.percentile_approx("length_of_stay_days", [0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("department_id").agg(F.count(F.lit(1)).alias("completed"), q.alias("_q"))
    return out.select(
        "department_id",
        "completed",
        F.col("_q")[0].cast("int").alias("los_p50"),
        F.col("_q")[1].cast("int").alias("los_p90"),
    )


def top_primary_codes(diagnoses: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent primary codes.

    Counts per code are exact: a grouped count is combined map-side, so the
    dominant code costs one partial count per task, and the result has one
    row per distinct code.
    """
    counts = (
        diagnoses.where(F.col("is_primary") & F.col("icd10_code").isNotNull())
        .groupBy("icd10_code")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    order = [F.col("approx_rows").desc(), F.col("icd10_code").asc()]
    return top_k(counts, order, k).select("rank", "icd10_code", "approx_rows")
