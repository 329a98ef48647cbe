"""Beds and long stays: how full departments are and which stays keep their beds unusually long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.episodes import with_stay_measures
from staylens.operators.usable import single_version


def bed_occupancy_monthly(stays: DataFrame, departments: DataFrame) -> DataFrame:
    """Bed days, peak census and occupancy rate per department and month.

    A stay is two events, one bed more on the day of admission and one less on the day of discharge,
    so the work doesn't grow with the days spent in bed. Events are summed per department and day
    first; what the running total then sorts is one row per day, however many stays there are.
    Open stays keep their bed through the last day seen in the data.
    """
    dated = stays.where("admit_date IS NOT NULL")
    last_day = dated.agg(F.max(F.greatest("admit_date", "discharge_date"))).first()[0]
    leaves = F.coalesce("discharge_date", F.date_add(F.lit(last_day).cast("date"), 1))
    events = F.array(F.struct(F.col("admit_date").alias("day"), F.lit(1).alias("beds")), F.struct(leaves.alias("day"), F.lit(-1).alias("beds")))
    changes = dated.where(leaves > F.col("admit_date")).select("department_id", F.inline(events)).groupBy("department_id", "day").agg(F.sum("beds").alias("beds"))
    by_day = Window.partitionBy("department_id").orderBy("day")
    spans = changes.select(
        "department_id", "day", F.lead("day").over(by_day).alias("until"), F.sum("beds").over(by_day).alias("census")
    ).where("census > 0")
    # The census is constant from one event to the next; a span is cut where months end.
    first_month = F.trunc("day", "month")
    months = F.explode(F.sequence(first_month, F.trunc(F.date_sub("until", 1), "month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    cut = spans.select("department_id", "day", "until", "census", months)
    days = F.datediff(F.least("until", F.add_months("month", 1)), F.greatest("day", "month"))
    filled = cut.groupBy("department_id", "month").agg(
        F.sum(F.col("census") * days).cast("long").alias("bed_days"), F.max("census").cast("long").alias("peak_census")
    )
    beds = single_version(departments, ["department_id"]).select("department_id", "bed_count")
    capacity = F.nullif(F.col("bed_count"), F.lit(0)) * F.dayofmonth(F.last_day("month"))
    return filled.join(beds, "department_id", "left").withColumn("occupancy_rate", F.col("bed_days") / capacity)


def long_stay_outliers(stays: DataFrame, percent: int = 90) -> DataFrame:
    """Completed stays longer than their department's percentile of the length of stay.

    ``los_p90`` is the smallest length that occurs there and that at least ``percent`` of the stays don't
    exceed. It comes from the number of stays per length, so no task sorts a department's stays.
    """
    measured = with_stay_measures(stays).where("length_of_stay_days IS NOT NULL")
    lengths = measured.groupBy("department_id", "length_of_stay_days").agg(F.count("*").alias("stays"))
    department = Window.partitionBy("department_id")
    reached = lengths.select(
        "department_id",
        "length_of_stay_days",
        F.sum("stays").over(department.orderBy("length_of_stay_days")).alias("up_to_here"),
        F.sum("stays").over(department).alias("all_stays"),
    ).where(F.col("up_to_here") * 100 >= F.col("all_stays") * percent)
    limits = reached.groupBy("department_id").agg(F.min("length_of_stay_days").alias("los_p90"))
    return measured.join(limits, "department_id").where(F.col("length_of_stay_days") > F.col("los_p90")).select(
        "encounter_id", "patient_id", "department_id", "admit_date", "discharge_date", "length_of_stay_days", "los_p90"
    )
