"""Stay-level measures, stay sequencing and 30-day readmission rules.

Sequencing work is partitioned by (patient, block of days) rather than by
patient alone: a placeholder identity or a frequent returner can hold a large
share of all stays, and a per-patient window would put all of them in one task.
Each block holds a bounded span of days, and the few facts that cross a block
boundary travel through a small table with one row per patient and block.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import date_bucket
from staylens.operators.usable import single_version

# Width of the day blocks that split one patient's history; must exceed the
# readmission window so that a window spans at most two blocks by default.
DEFAULT_BLOCK_DAYS = 1
# Sort position of stays without an admission date: before every block.
_NO_DATE_BLOCK = -(2**62)


def distinct_stays(encounters: DataFrame) -> DataFrame:
    """Encounters whose id has exactly one distinct row."""
    return single_version(encounters, ["encounter_id"])


def stay_measures(stays: DataFrame) -> DataFrame:
    """Length of stay in days and the stay, discharge and index-discharge counters."""
    discharged = F.col("discharge_date").isNotNull().cast("int")
    return stays.select(
        "encounter_id",
        F.datediff("discharge_date", "admit_date").cast("int").alias("length_of_stay_days"),
        F.lit(1).cast("int").alias("encounter_count"),
        discharged.alias("discharge_count"),
        discharged.alias("index_discharge_flag"),
    )


def with_stay_measures(stays: DataFrame) -> DataFrame:
    discharged = F.col("discharge_date").isNotNull().cast("int")
    return stays.withColumns(
        {
            "length_of_stay_days": F.datediff("discharge_date", "admit_date").cast("int"),
            "encounter_count": F.lit(1).cast("int"),
            "discharge_count": discharged,
            "index_discharge_flag": discharged,
        }
    )


def with_next_admission(
    stays: DataFrame,
    patient: str = "patient_id",
    admit: str = "admit_date",
    stay_id: str = "encounter_id",
    block_days: int = DEFAULT_BLOCK_DAYS,
) -> DataFrame:
    """Add ``next_encounter_id`` and ``next_admit_date``: the patient's next stay
    in (admit date, stay id) order, stays without admit date first.

    ``lead`` runs inside (patient, block) partitions; the last stay of a block
    takes the first stay of the patient's next non-empty block, found with a
    window over one row per (patient, block).
    """
    block = F.coalesce(date_bucket(admit, block_days), F.lit(_NO_DATE_BLOCK))
    staged = stays.withColumn("_blk", block)
    order = [F.col(admit).asc_nulls_first(), F.col(stay_id)]
    in_block = Window.partitionBy(patient, "_blk").orderBy(*order)
    here = F.struct(F.col(admit).alias("d"), F.col(stay_id).alias("id"))
    staged = staged.withColumn("_next", F.lead(here).over(in_block)).withColumn("_pos", F.row_number().over(in_block))
    firsts = staged.where("_pos = 1").select(patient, "_blk", here.alias("_first"))
    following = firsts.select(
        patient,
        "_blk",
        F.lead("_first").over(Window.partitionBy(patient).orderBy("_blk")).alias("_next_block_first"),
    )
    joined = staged.join(following, [patient, "_blk"], "left")
    nxt = F.coalesce(F.col("_next"), F.col("_next_block_first"))
    return joined.withColumns({"next_encounter_id": nxt["id"], "next_admit_date": nxt["d"]}).drop(
        "_blk", "_next", "_pos", "_next_block_first"
    )


def next_admission(stays: DataFrame, block_days: int = DEFAULT_BLOCK_DAYS) -> DataFrame:
    dated = stays.where(F.col("admit_date").isNotNull())
    return with_next_admission(dated, block_days=block_days).select(
        "encounter_id",
        "patient_id",
        "admit_date",
        "discharge_date",
        "next_encounter_id",
        "next_admit_date",
        F.datediff("next_admit_date", "discharge_date").cast("int").alias("days_to_next"),
    )


def readmitted_next_flag(days: int = 30):
    d, n = F.col("discharge_date"), F.col("next_admit_date")
    hit = d.isNotNull() & n.isNotNull() & (n > d) & (n <= F.date_add(d, days))
    return F.when(hit, 1).otherwise(0).cast("int")


def with_readmission_next(stays: DataFrame, days: int = 30, block_days: int = DEFAULT_BLOCK_DAYS) -> DataFrame:
    """Flag a stay when the patient's next admission lies in (discharge, discharge + days]."""
    return (
        with_next_admission(stays, block_days=block_days)
        .withColumn("readmission_30d_flag", readmitted_next_flag(days))
        .drop("next_encounter_id", "next_admit_date")
    )


def with_readmission_any(
    stays: DataFrame,
    days: int = 30,
    patient: str = "patient_id",
    admit: str = "admit_date",
    discharge: str = "discharge_date",
    dates: DataFrame | None = None,
) -> DataFrame:
    """Add ``first_readmit_date`` and ``readmission_30d_flag`` by the any-admission rule.

    ``first_readmit_date`` is the earliest admission of the same patient, the stay
    itself included, in (discharge, discharge + days]. It depends on the patient and
    the discharge day alone, so it is looked up by them. Sorted by day from last to
    first, discharges before admissions of the same day, a running minimum gives each
    discharge day the first admission strictly after it; equal days follow each other
    and only the first of them is kept. One shuffle and one sort do all of this. A day
    and its kind are one number, twice the day plus one for a discharge, so the rows of
    a patient with very many stays are small, and both the sort and the window can
    spill them.

    ``dates`` may hold the same stays before attributes were joined to them; the days
    are then taken from there, and the joins do not run a second time. Stays of other
    patients may be among them.
    """
    seen = F.explode(F.array(F.unix_date(admit) * 2, F.unix_date(discharge) * 2 + 1))
    day = (stays if dates is None else dates).select(F.col(patient).alias("_patient"), seen.alias("_day"))
    by_day = Window.partitionBy("_patient").orderBy(F.col("_day").desc())
    is_discharge = F.col("_day").bitwiseAND(1) == 1
    nearest = F.min(F.when(~is_discharge, F.col("_day"))).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    day = day.where("_day IS NOT NULL").withColumns({"_first": nearest, "_before": F.lag("_day").over(by_day)})
    first = day.where(is_discharge & ~F.col("_day").eqNullSafe(F.col("_before"))).select(
        "_patient", *[F.date_from_unix_date(F.shiftright(c, 1)).alias(name) for c, name in (("_day", "_at"), ("_first", "_first"))]
    )
    joined = stays.join(first, (F.col(patient) == F.col("_patient")) & (F.col(discharge) == F.col("_at")), "left")
    reached = F.when(F.col("_first") <= F.date_add(F.col(discharge), days), F.col("_first"))
    return (
        joined.withColumn("first_readmit_date", reached)
        .withColumn("readmission_30d_flag", F.col("first_readmit_date").isNotNull().cast("int"))
        .drop("_patient", "_at", "_first")
    )


def readmission_flags_any(stays: DataFrame, days: int = 30) -> DataFrame:
    dated = stays.where(F.col("admit_date").isNotNull())
    return with_readmission_any(dated, days).select(
        "encounter_id", "patient_id", "discharge_date", "first_readmit_date", "readmission_30d_flag"
    )


def readmission_flags_next(stays: DataFrame, days: int = 30) -> DataFrame:
    dated = stays.where(F.col("admit_date").isNotNull())
    return with_readmission_next(dated, days).select(
        "encounter_id", "patient_id", "discharge_date", "readmission_30d_flag"
    )


def readmission_rule_gap(stays: DataFrame, days: int = 30) -> DataFrame:
    """Stays flagged by the any-admission rule but not by the next-admission rule."""
    dated = stays.where(F.col("admit_date").isNotNull())
    both = with_readmission_any(with_next_admission(dated), days)
    return both.where((F.col("readmission_30d_flag") == 1) & (readmitted_next_flag(days) == 0)).select(
        "encounter_id", "patient_id", "discharge_date", "next_admit_date", "first_readmit_date"
    )


def inpatient_stays(stays: DataFrame, departments: DataFrame, department_type: str = "Inpatient") -> DataFrame:
    """Stays whose department has a usable row of the given type (exact match).

    No broadcast hint: the optimizer broadcasts the department side only while
    its estimated size stays under ``spark.sql.autoBroadcastJoinThreshold``, and
    adaptive execution re-checks that against the real size at run time.
    """
    scope = single_version(departments, ["department_id"]).where(F.col("department_type") == department_type)
    return stays.join(scope.select("department_id"), "department_id", "left_semi").select(*stays.columns)


def care_episodes(stays: DataFrame, block_days: int = 92) -> DataFrame:
    """Chain each patient's transfers and overlapping stays into episodes.

    A stay joins the current episode when it is admitted on or before the latest
    discharge so far (an open stay reaches forever); otherwise it starts one.
    Because an episode ends before the next one starts, the running maximum over
    all earlier stays of the patient equals the one over the current episode.

    Both running values (latest discharge, last episode start) are computed
    inside (patient, block of days) partitions and completed with the value
    carried from earlier blocks, taken from one row per (patient, block). The
    final per-episode aggregate combines partial counts map-side, so even one
    endless episode of a hot patient is not gathered into one task.
    """
    patient = "patient_id"
    reach = F.coalesce(F.col("discharge_date"), F.lit("9999-12-31").cast("date"))
    staged = stays.where(F.col("admit_date").isNotNull()).withColumns(
        {"_blk": date_bucket("admit_date", block_days), "_reach": reach}
    )
    in_block = Window.partitionBy(patient, "_blk").orderBy("admit_date", "encounter_id")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy(patient).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_prev_in", F.max("_reach").over(before))
    carried = (
        staged.groupBy(patient, "_blk")
        .agg(F.max("_reach").alias("_bmax"))
        .select(patient, "_blk", F.max("_bmax").over(earlier_blocks).alias("_carry"))
    )
    staged = staged.join(carried, [patient, "_blk"], "left")
    prev = F.greatest(F.col("_prev_in"), F.col("_carry"))
    start_key = F.when(
        prev.isNull() | (F.col("admit_date") > prev), F.struct(F.col("admit_date").alias("d"), F.col("encounter_id").alias("id"))
    )
    staged = staged.withColumn("_start", start_key).withColumn(
        "_last_in", F.last("_start", ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    )
    carried_start = (
        staged.groupBy(patient, "_blk")
        .agg(F.max("_start").alias("_blast"))
        .select(patient, "_blk", F.last("_blast", ignorenulls=True).over(earlier_blocks).alias("_cstart"))
    )
    tagged = staged.join(carried_start, [patient, "_blk"], "left").withColumn(
        "_episode", F.coalesce(F.col("_last_in"), F.col("_cstart"))
    )
    return tagged.groupBy(patient, "_episode").agg(
        F.count_if(F.col("discharge_date").isNull()).alias("_open"),
        F.max("discharge_date").alias("_end"),
        F.count(F.lit(1)).alias("stays"),
    ).select(
        F.col("_episode.id").alias("first_encounter_id"),
        patient,
        F.col("_episode.d").alias("episode_start"),
        F.when(F.col("_open") == 0, F.col("_end")).alias("episode_end"),
        "stays",
    )


def care_episode_readmissions(stays: DataFrame, days: int = 30) -> DataFrame:
    """30-day readmission rate per facility counted per care episode.

    An episode is indexed at the facility of its first stay and counts as
    readmitted when another episode of the patient starts within ``days`` after
    it ends, so a transfer or an overlapping stay inside one episode is never a
    return. Open episodes are not index discharges.
    """
    # An episode discharged before its admission ends where it starts, so it is never its own return.
    ends = F.when(F.col("episode_end").isNotNull(), F.greatest("episode_start", "episode_end"))
    eps = care_episodes(stays).withColumn("episode_end", ends)
    flagged = with_readmission_any(eps, days, admit="episode_start", discharge="episode_end")
    facility = stays.select(F.col("encounter_id").alias("first_encounter_id"), "facility_id")
    grouped = flagged.join(facility, "first_encounter_id").groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count("episode_end").alias("index_episodes"),
        F.sum("readmission_30d_flag").cast("long").alias("readmissions"),
    )
    return grouped.withColumn(
        "readmission_rate",
        F.when(F.col("index_episodes") > 0, F.col("readmissions") / F.col("index_episodes")),
    )


def readmission_interval_distribution(stays: DataFrame, days: int = 30) -> DataFrame:
    """Stays per facility by days from discharge to the patient's next admission.

    ``days_bucket`` is the number of days for 0 to ``days``, -1 when the next stay
    starts before the discharge (transfer or overlap) and ``days`` + 1 beyond the
    window. Only discharged stays followed by another stay count. The shape of
    this curve is what a readmission window is chosen from.
    """
    nxt = next_admission(stays).where(F.col("days_to_next").isNotNull())
    gap = F.col("days_to_next")
    bucket = F.when(gap < 0, -1).when(gap > days, days + 1).otherwise(gap).cast("int")
    facility = stays.select("encounter_id", "facility_id")
    return (
        nxt.join(facility, "encounter_id")
        .groupBy("facility_id", bucket.alias("days_bucket"))
        .agg(F.count(F.lit(1)).alias("stays"))
    )
