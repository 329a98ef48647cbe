"""Named metrics over the fact.

Rates are always a ratio of summed counts at the requested grain, never an
average of finer rates, so every grouping aggregates partially before its
shuffle and a hot facility or code only grows one partial sum per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import month_start

GRAIN = ["facility_key", "department_key", "diagnosis_key", "age_group"]


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def rounded_ratio(num, den, digits: int = 1, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero on its decimal value."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    exact = (num.cast("decimal(38,0)") * F.lit(scale)).cast("decimal(38,6)") / den.cast("decimal(38,0)")
    return F.when(den != 0, F.round(exact, digits).cast("double"))


def readmission_rate_monthly(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("discharge_count") == 1).withColumn("discharge_month", month_start("discharge_date"))
    out = rows.groupBy("discharge_month", *GRAIN).agg(
        F.sum("index_discharge_flag").cast("long").alias("index_discharges"),
        F.sum("readmission_30d_flag").cast("long").alias("readmissions"),
    )
    return out.withColumn("readmission_rate", safe_ratio("readmissions", "index_discharges"))


def average_los_monthly(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("length_of_stay_days").isNotNull()).withColumn(
        "discharge_month", month_start("discharge_date")
    )
    out = rows.groupBy("discharge_month", *GRAIN).agg(
        F.count(F.lit(1)).alias("completed_stays"),
        F.sum("length_of_stay_days").cast("long").alias("los_sum"),
    )
    return out.withColumn("average_los", safe_ratio("los_sum", "completed_stays"))


def encounter_count_daily(fact: DataFrame) -> DataFrame:
    return fact.groupBy("admit_date", "facility_key", "department_key").agg(
        F.sum("encounter_count").cast("long").alias("encounters")
    )


def discharge_count_daily(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("discharge_date").isNotNull())
        .groupBy("discharge_date", "facility_key", "department_key")
        .agg(F.sum("discharge_count").cast("long").alias("discharges"))
    )


def readmission_count_monthly(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("discharge_date").isNotNull()).withColumn(
        "discharge_month", month_start("discharge_date")
    )
    return rows.groupBy("discharge_month", "facility_key", "department_key", "diagnosis_key").agg(
        F.sum("readmission_30d_flag").cast("long").alias("readmissions")
    )


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row of validation totals."""
    totals = fact.agg(
        F.count(F.lit(1)).alias("stays"),
        F.coalesce(F.sum("discharge_count"), F.lit(0)).cast("long").alias("discharges"),
        F.coalesce(F.sum("index_discharge_flag"), F.lit(0)).cast("long").alias("index_discharges"),
        F.coalesce(F.sum("readmission_30d_flag"), F.lit(0)).cast("long").alias("readmissions"),
        F.coalesce(F.sum("length_of_stay_days"), F.lit(0)).cast("long").alias("los_sum"),
        F.avg("length_of_stay_days").alias("average_los"),
    )
    return totals.withColumn("readmission_rate", safe_ratio("readmissions", "index_discharges"))


def weighted_los(fact: DataFrame) -> DataFrame:
    """Plain and weighted mean length of stay per department."""
    los = F.col("length_of_stay_days")
    out = fact.groupBy("department_key").agg(
        F.sum("encounter_count").cast("long").alias("encounters"),
        F.avg(los).alias("average_los"),
        F.sum(F.when(los.isNotNull(), los * F.col("encounter_count"))).alias("_weighted_sum"),
    )
    return out.select(
        "department_key",
        "encounters",
        "average_los",
        safe_ratio("_weighted_sum", "encounters").alias("weighted_average_los"),
    )


def measures_by_date_role(fact: DataFrame) -> DataFrame:
    """Monthly counts by admission month and by discharge month, in one pass."""
    roles = F.array(
        F.struct(F.lit("discharge").alias("date_role"), month_start("discharge_date").alias("month")),
        F.struct(F.lit("admit").alias("date_role"), month_start("admit_date").alias("month")),
    )
    rows = fact.select(F.inline(roles), "encounter_count", "discharge_count", "readmission_30d_flag")
    return rows.groupBy("date_role", "month").agg(
        F.sum("encounter_count").cast("long").alias("encounters"),
        F.sum("discharge_count").cast("long").alias("discharges"),
        F.sum("readmission_30d_flag").cast("long").alias("readmissions"),
    )


def rank_cohorts(fact: DataFrame, min_discharges: int = 20, k: int = 20) -> DataFrame:
    """Department and diagnosis cohorts with the highest readmission rate."""
    cohorts = (
        fact.where(F.col("diagnosis_key").isNotNull())
        .groupBy("department_key", "diagnosis_key")
        .agg(
            F.sum("index_discharge_flag").cast("long").alias("index_discharges"),
            F.sum("readmission_30d_flag").cast("long").alias("readmissions"),
        )
        .where(F.col("index_discharges") >= min_discharges)
        .withColumn("readmission_rate", safe_ratio("readmissions", "index_discharges"))
    )
    order = [
        F.col("readmission_rate").desc_nulls_last(),
        F.col("index_discharges").desc(),
        F.col("department_key").asc(),
        F.col("diagnosis_key").asc(),
    ]
    return top_k(cohorts, order, k).select(
        "rank", "department_key", "diagnosis_key", "index_discharges", "readmissions", "readmission_rate"
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total ``order`` with their rank 1 to k.

    ``limit`` after ``orderBy`` plans as a take-ordered top-k, so each task keeps
    at most ``k`` rows; the ranking window then sees at most ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def frequent_readmitters(wide: DataFrame, k: int = 25) -> DataFrame:
    per_patient = wide.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("readmission_30d_flag").cast("long").alias("readmissions")
    )
    order = [F.col("readmissions").desc(), F.col("stays").desc(), F.col("patient_id").asc()]
    return top_k(per_patient, order, k).select("rank", "patient_id", "stays", "readmissions")


def recent_encounters(fact: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("discharge_date").desc_nulls_last(), F.col("encounter_id").asc()]
    return top_k(fact, order, n).select(
        "rank", "encounter_id", "admit_date", "discharge_date", "length_of_stay_days", "readmission_30d_flag"
    )


def encounter_detail(wide: DataFrame, patient_id: str = "P0000000001") -> DataFrame:
    """Drill-through rows of one patient. The filter is on the sequencing
    partition key, so Catalyst pushes it below the readmission window."""
    rows = wide.where(F.col("patient_id") == F.lit(patient_id))
    return rows.select(
        F.lit(patient_id).alias("patient_id"),
        "encounter_id",
        "admit_date",
        "discharge_date",
        "length_of_stay_days",
        "index_discharge_flag",
        "readmission_30d_flag",
    ).orderBy("encounter_id")


# Registry of named metrics: the sums each needs and how the value follows from them.
METRICS = {
    "readmission_rate_30d": (("readmission_30d_flag", "index_discharge_flag"), lambda s: safe_ratio(s[0], s[1])),
    "average_length_of_stay": (("length_of_stay_days", "_completed"), lambda s: safe_ratio(s[0], s[1])),
    "weighted_length_of_stay": (("length_of_stay_days", "encounter_count"), lambda s: safe_ratio(s[0], s[1])),
    "encounter_count": (("encounter_count",), lambda s: s[0]),
    "discharge_count": (("discharge_count",), lambda s: s[0]),
    "readmission_count_30d": (("readmission_30d_flag",), lambda s: s[0]),
}
PERIODS = {"day": lambda c: F.col(c), "month": lambda c: month_start(c)}
DATE_ROLES = {"discharge": "discharge_date", "admit": "admit_date"}


def evaluate_metrics(
    fact: DataFrame,
    names: list[str],
    by: list[str] = (),
    period: str | None = "month",
    date_role: str = "discharge",
) -> DataFrame:
    """Named metrics at any grain: ``by`` columns plus an optional period of the
    chosen date role. Each metric is computed from grouped sums, so a coarser
    grain never averages finer rates."""
    rows = fact.withColumn("_completed", F.col("length_of_stay_days").isNotNull().cast("int"))
    keys = list(by)
    if period is not None:
        rows = rows.withColumn("period", PERIODS[period](DATE_ROLES[date_role]))
        keys = ["period", *keys]
    sums = sorted({c for n in names for c in METRICS[n][0]})
    grouped = rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(f"_sum_{c}") for c in sums])
    values = []
    for name in names:
        columns, formula = METRICS[name]
        values.append(formula([F.col(f"_sum_{c}") for c in columns]).alias(name))
    return grouped.select(*keys, *values)
