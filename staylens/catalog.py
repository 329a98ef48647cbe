"""Ready-to-run jobs: each takes a session and a folder of source tables.

These functions are the public entry points of the library. Each reads the
tables it needs from ``source_dir`` (one Parquet file per table) and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from secrets import token_bytes
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import dimensions as dims
from staylens.operators import episodes
from staylens.operators.diagnoses import primary_diagnosis as _primary_diagnosis
from staylens.operators.keys import assign_keys
from staylens.operators.star import StarBuilder, StarOptions
from staylens.operators.usable import single_version
from staylens.operators import approximate, capacity, corpus, identity, model_drift, outcomes, quality, risk
from staylens.plans import coding, history, jobs, metrics, refresh, release, reports, star_refresh
from staylens.session import write_stage
from staylens.sources import exports, feed
from staylens.sources.sinks import current_run, publish, scratch_target
from staylens.sources.tables import Tables


def _star(spark: SparkSession, source_dir: str, rule: str = "any") -> StarBuilder:
    return StarBuilder(Tables(spark, source_dir).sources(), StarOptions(rule=rule))


def _stays(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes.distinct_stays(Tables(spark, source_dir)["encounters"])


# Dimensions --------------------------------------------------------------
def dim_date_observed(spark, source_dir):
    return dims.dim_date_observed(Tables(spark, source_dir)["encounters"])


def calendar_days(spark, source_dir):
    return dims.calendar_days(Tables(spark, source_dir)["encounters"])


def dim_patient(spark, source_dir):
    return dims.dim_patient(Tables(spark, source_dir)["patients"])


def dim_facility(spark, source_dir):
    return dims.dim_facility(Tables(spark, source_dir)["facilities"])


def dim_department(spark, source_dir):
    return dims.dim_department(Tables(spark, source_dir)["departments"])


def dim_diagnosis_primary(spark, source_dir):
    return dims.dim_diagnosis_primary(Tables(spark, source_dir)["diagnoses"])


def dim_diagnosis_all(spark, source_dir):
    return dims.dim_diagnosis_all(Tables(spark, source_dir)["diagnoses"])


def dim_age_group(spark, source_dir):
    return dims.dim_age_group(spark)


def dim_patient_banded(spark, source_dir):
    return _star(spark, source_dir).dim_patient_banded


def assign_surrogate_keys(spark, source_dir, existing_before: str = "2025-01-01"):
    """Keys for patients: those seen in a stay admitted before ``existing_before``
    keep 1..E in id order; the others continue from E + 1 in id order."""
    tables = Tables(spark, source_dir)
    members = tables["patients"].select("patient_id").distinct()
    existing = (
        tables["encounters"]
        .where(F.col("admit_date") < F.lit(existing_before).cast("date"))
        .select("patient_id")
        .distinct()
        .withColumn("_existing", F.lit(True))
    )
    flagged = members.join(existing, "patient_id", "left").withColumn("is_new", F.col("_existing").isNull())
    keyed = assign_keys(flagged, ["is_new", "patient_id"], "patient_key")
    return keyed.select("patient_id", "patient_key", "is_new")


# Stays and sequencing ------------------------------------------------------
def stay_measures(spark, source_dir):
    return episodes.stay_measures(_stays(spark, source_dir))


def age_at_admission(spark, source_dir):
    return _star(spark, source_dir).stays.select(
        "encounter_id", "patient_id", "birth_date", "admit_date", "age_at_admit", "age_group", "age_group_key"
    )


def next_admission(spark, source_dir):
    return episodes.next_admission(_stays(spark, source_dir))


def readmission_flags_next(spark, source_dir):
    return episodes.readmission_flags_next(_stays(spark, source_dir))


def readmission_flags_any(spark, source_dir):
    return episodes.readmission_flags_any(_stays(spark, source_dir))


def readmission_rule_gap(spark, source_dir):
    return episodes.readmission_rule_gap(_stays(spark, source_dir))


def primary_diagnosis(spark, source_dir):
    tables = Tables(spark, source_dir)
    return _primary_diagnosis(episodes.distinct_stays(tables["encounters"]), tables["diagnoses"])


def inpatient_stays(spark, source_dir):
    tables = Tables(spark, source_dir)
    return episodes.inpatient_stays(episodes.distinct_stays(tables["encounters"]), tables["departments"])


def care_episodes(spark, source_dir):
    return episodes.care_episodes(_stays(spark, source_dir))


# Fact, star view and metrics -----------------------------------------------
def fact_encounter_outcomes(spark, source_dir):
    return _star(spark, source_dir).fact


def star_view(spark, source_dir):
    return _star(spark, source_dir).star_view


def readmission_rate_monthly(spark, source_dir):
    return metrics.readmission_rate_monthly(_star(spark, source_dir).fact)


def average_los_monthly(spark, source_dir):
    return metrics.average_los_monthly(_star(spark, source_dir).fact)


def encounter_count_daily(spark, source_dir):
    return metrics.encounter_count_daily(_star(spark, source_dir).fact)


def discharge_count_daily(spark, source_dir):
    return metrics.discharge_count_daily(_star(spark, source_dir).fact)


def readmission_count_monthly(spark, source_dir):
    return metrics.readmission_count_monthly(_star(spark, source_dir).fact)


def kpi_summary(spark, source_dir):
    return metrics.kpi_summary(_star(spark, source_dir).fact)


def weighted_los(spark, source_dir):
    return metrics.weighted_los(_star(spark, source_dir).fact)


def measures_by_date_role(spark, source_dir):
    return metrics.measures_by_date_role(_star(spark, source_dir).fact)


def rank_cohorts(spark, source_dir, min_discharges: int = 20, k: int = 20):
    return metrics.rank_cohorts(_star(spark, source_dir).fact, min_discharges, k)


def frequent_readmitters(spark, source_dir, k: int = 25):
    return metrics.frequent_readmitters(_star(spark, source_dir).wide, k)


def recent_encounters(spark, source_dir, n: int = 10):
    return metrics.recent_encounters(_star(spark, source_dir).fact, n)


def encounter_detail(spark, source_dir, patient_id: str = "P0000000001"):
    return metrics.encounter_detail(_star(spark, source_dir).wide, patient_id)


def los_by_department(spark, source_dir):
    return reports.los_by_department(_star(spark, source_dir).star_view)


def readmission_breakdown(spark, source_dir):
    return reports.readmission_breakdown(_star(spark, source_dir).wide)


def overview_report(spark, source_dir):
    return reports.overview_report(_star(spark, source_dir).star_view)


def readmission_report(spark, source_dir, k: int = 10):
    return reports.readmission_report(_star(spark, source_dir).star_view, k)


def los_report(spark, source_dir):
    return reports.los_report(_star(spark, source_dir).star_view)


def cohort_report(spark, source_dir):
    return reports.cohort_report(_star(spark, source_dir).star_view)


def drill_down(spark, source_dir):
    return reports.drill_down(_star(spark, source_dir).star_view)


def diagnosis_age_matrix(spark, source_dir):
    return reports.diagnosis_age_matrix(_star(spark, source_dir).star_view)


def slice_star(spark, source_dir, filters: dict | None = None):
    return reports.slice_star(_star(spark, source_dir).star_view, filters)


def facility_scorecard(spark, source_dir):
    return reports.facility_scorecard(_star(spark, source_dir).star_view)


def reconcile_report_totals(spark, source_dir):
    star = _star(spark, source_dir)
    return reports.reconcile_report_totals(metrics.kpi_summary(star.fact), reports.overview_report(star.star_view))


def department_diagnosis_readmission(spark, source_dir):
    """Readmission rate by department and primary code, straight from the sources."""
    tables = Tables(spark, source_dir)
    stays = episodes.distinct_stays(tables["encounters"])
    flagged = episodes.with_readmission_any(stays)
    measured = episodes.with_stay_measures(flagged)
    coded = measured.join(_primary_diagnosis(stays, tables["diagnoses"]), "encounter_id")
    departments = single_version(tables["departments"], ["department_id"]).select("department_id", "department_name")
    grouped = (
        coded.join(departments, "department_id", "left")
        .groupBy("department_id", "department_name", "icd10_code")
        .agg(
            F.sum("index_discharge_flag").cast("long").alias("index_discharges"),
            F.sum("readmission_30d_flag").cast("long").alias("readmissions"),
        )
        .withColumn("readmission_rate", metrics.safe_ratio("readmissions", "index_discharges"))
    )
    return grouped.orderBy(F.col("readmission_rate").desc_nulls_last(), "department_id", "icd10_code")


def inpatient_readmission_rate(spark, source_dir):
    tables = Tables(spark, source_dir)
    scoped = episodes.inpatient_stays(episodes.distinct_stays(tables["encounters"]), tables["departments"])
    flagged = episodes.with_readmission_any(scoped)
    grouped = flagged.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count("discharge_date").alias("index_discharges"),
        F.sum("readmission_30d_flag").cast("long").alias("readmissions"),
    )
    return grouped.withColumn("readmission_rate", metrics.safe_ratio("readmissions", "index_discharges"))


def star_row_counts(spark, source_dir):
    star = _star(spark, source_dir)
    encounters = star.sources["encounters"]
    outputs = {
        "dim_patient": star.dim_patient,
        "dim_patient_banded": star.dim_patient_banded,
        "dim_facility": star.dim_facility,
        "dim_department": star.dim_department,
        "dim_diagnosis_primary": star.dim_diagnosis_primary,
        "dim_diagnosis_all": star.dim_diagnosis_all,
        "dim_age_group": dims.dim_age_group(spark),
        "dim_date_observed": star.dim_date_observed,
        "calendar_days": dims.calendar_days(encounters),
        "fact_encounter_outcomes": star.fact,
    }
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in outputs.items()]
    out = counts[0]
    for piece in counts[1:]:
        out = out.unionByName(piece)
    return out


# Data quality and profiles ---------------------------------------------------
def _sources(spark, source_dir):
    return Tables(spark, source_dir).sources()


def quality_report(spark, source_dir, target: str | None = None):
    """The rule report, written as a table under ``target`` and returned."""
    report = quality.quality_report(_sources(spark, source_dir))
    return jobs.write_quality_report(report, target or scratch_target(spark, "quality"))


def check_not_null(spark, source_dir):
    return quality.check_not_null(_sources(spark, source_dir))


def check_unique_keys(spark, source_dir):
    return quality.check_unique_keys(_sources(spark, source_dir))


def check_foreign_keys(spark, source_dir):
    return quality.check_foreign_keys(_sources(spark, source_dir))


def check_lengths(spark, source_dir):
    return quality.check_lengths(_sources(spark, source_dir))


def check_primary_diagnosis(spark, source_dir):
    return quality.check_primary_diagnosis(_sources(spark, source_dir))


def check_row_rules(spark, source_dir):
    return quality.check_row_rules(_sources(spark, source_dir))


def profile_joins(spark, source_dir):
    return quality.profile_joins(_sources(spark, source_dir))


def profile_sources(spark, source_dir):
    return quality.profile_sources(_sources(spark, source_dir))


def source_row_counts(spark, source_dir):
    return quality.source_row_counts(_sources(spark, source_dir))


# Publishing jobs -----------------------------------------------------------------
def load_sources(spark, source_dir, target: str | None = None):
    """Validate the sources and publish all five under ``target`` or none.

    Without a target the job writes into a fresh folder of the shared
    checkpoint location.
    """
    return jobs.load_sources(_sources(spark, source_dir), target or scratch_target(spark, "sources"))


def build_star_rebuild(spark, source_dir, target: str | None = None, reset: bool = False):
    return jobs.build_star_rebuild(_sources(spark, source_dir), target or scratch_target(spark, "star"), reset)


def build_star_upsert(spark, source_dir, target: str | None = None):
    return jobs.build_star_upsert(_sources(spark, source_dir), target or scratch_target(spark, "star-snapshot"))


def build_star_insert_missing(spark, source_dir, target: str | None = None):
    return jobs.build_star_insert_missing(
        _sources(spark, source_dir), target or scratch_target(spark, "star-append")
    )


def publish_deidentified_stays(spark, source_dir, target: str | None = None, secret: bytes | None = None):
    """Write the stays without ids and true dates; without a secret a new one is drawn and not kept,
    so the codes can't be linked with those of another release."""
    wide = _star(spark, source_dir).wide
    return release.publish_deidentified_stays(wide, secret or token_bytes(32), target or scratch_target(spark, "release"))


# Replies and scripts ---------------------------------------------------------
def response_text(spark, source_dir):
    return corpus.response_text(Tables(spark, source_dir)["agent_replies"])


def split_sections(spark, source_dir):
    return corpus.split_sections(response_text(spark, source_dir))


def extract_sql(spark, source_dir):
    return corpus.extract_sql(response_text(spark, source_dir))


def target_model_changes(spark, source_dir):
    """Which columns each reply's model adds, removes or retypes against the reply before."""
    return model_drift.target_model_changes(Tables(spark, source_dir)["agent_replies"], extract_sql(spark, source_dir))


def generate_scripts_from_replies(spark, source_dir, target: str | None = None):
    """Write one script per successful reply and the failed replies with their
    error to separate tables; returns all replies with script or error."""
    scripts = corpus.assemble_scripts(extract_sql(spark, source_dir))
    target = target or scratch_target(spark, "scripts")
    publish(
        {
            "generated_scripts": scripts.where(F.col("error").isNull()).select("reply_id", "script"),
            "failed_replies": scripts.where(F.col("error").isNotNull()).select("reply_id", "error"),
        },
        target,
        reset=True,
    )
    return scripts


def split_batches(spark, source_dir):
    return corpus.split_batches(Tables(spark, source_dir)["sql_scripts"])


def split_statements(spark, source_dir):
    return corpus.split_statements(Tables(spark, source_dir)["sql_scripts"])


def audit_sql_scripts(spark, source_dir, target: str | None = None):
    """Write the audit table and a run queue holding only the allowed scripts."""
    scripts = Tables(spark, source_dir)["sql_scripts"]
    audited = corpus.audit_scripts(scripts)
    target = target or scratch_target(spark, "audit")
    queue = scripts.join(audited.where("execution_allowed").select("script_id"), "script_id", "left_semi")
    publish({"script_audit": audited, "run_queue": queue}, target, reset=True)
    return audited


def audit_rule_summary(spark, source_dir):
    return corpus.audit_rule_summary(corpus.audit_scripts(Tables(spark, source_dir)["sql_scripts"]))


def replies_to_audit(spark, source_dir):
    generated = corpus.assemble_scripts(extract_sql(spark, source_dir))
    return corpus.replies_to_audit(Tables(spark, source_dir)["sql_scripts"], generated)


# Delivery feed -----------------------------------------------------------------
def parse_encounter_feed(spark, source_dir):
    return feed.parse_encounter_feed(Tables(spark, source_dir)["encounter_feed"])


def quarantine_feed_lines(spark, source_dir, target: str | None = None):
    """List unloadable feed lines and write them to their own table."""
    bad = feed.quarantine_feed_lines(Tables(spark, source_dir)["encounter_feed"])
    publish({"quarantined_lines": bad}, target or scratch_target(spark, "quarantine"), reset=True)
    return bad


def feed_delivery_summary(spark, source_dir):
    return feed.feed_delivery_summary(Tables(spark, source_dir)["encounter_feed"])


def refresh_encounters_from_feed(spark, source_dir, target: str | None = None):
    tables = Tables(spark, source_dir)
    return jobs.refresh_encounters_from_feed(
        tables["encounters"], tables["encounter_feed"], target or scratch_target(spark, "encounters")
    )


def refresh_star_from_feed(spark, source_dir, target: str | None = None):
    """Bring the feed into the star under ``target``, which is published first if it isn't there."""
    tables = Tables(spark, source_dir)
    target = target or scratch_target(spark, "star")
    if current_run(spark, target) is None:
        star_refresh.publish_star(tables.sources(), target)
    return star_refresh.refresh_star(tables.sources(), tables["encounter_feed"], target)


def append_star_from_feed(spark, source_dir, target: str | None = None):
    """Append the feed's new stays to the append-only star under ``target``, stored first if it isn't there."""
    tables = Tables(spark, source_dir)
    target = target or scratch_target(spark, "star-append")
    if current_run(spark, target) is None:
        jobs.build_star_insert_missing(tables.sources(), target)
    stays = write_stage(refresh.refresh_encounters(tables["encounters"], tables["encounter_feed"]), "refreshed-stays")
    return jobs.build_star_insert_missing({**tables.sources(), "encounters": stays.select(*refresh.ENCOUNTER_COLUMNS)}, target)


def append_encounter_history(spark, source_dir, table: str | None = None, location: str | None = None):
    """Bring the feed into the history table ``table``; by default a new one with a name of its own."""
    tables = Tables(spark, source_dir)
    table = table or f"encounter_history_{uuid4().hex}"
    location = location or scratch_target(spark, table)
    return history.append_encounter_history(tables["encounters"], tables["encounter_feed"], table, location)


def restated_report_months(spark, source_dir):
    tables = Tables(spark, source_dir)
    return refresh.restated_report_months(tables["encounters"], tables["encounter_feed"])


def feed_late_corrections(spark, source_dir):
    tables = Tables(spark, source_dir)
    return feed.feed_late_corrections(tables["encounters"], tables["encounter_feed"])


# Coding exports ------------------------------------------------------------------
def parse_diagnosis_exports(spark, source_dir):
    return exports.parse_diagnosis_exports(Tables(spark, source_dir)["diagnosis_exports"])


def load_diagnosis_exports(spark, source_dir, target: str | None = None):
    """Take the exports into the diagnoses table; ``target`` keeps it with the ledger of judged exports."""
    tables = Tables(spark, source_dir)
    return coding.load_diagnosis_exports(
        tables["diagnoses"], tables["diagnosis_exports"], target or scratch_target(spark, "diagnoses")
    )


# Sketches, identities and risk ---------------------------------------------------
def approx_distinct_patients(spark, source_dir):
    return approximate.approx_distinct_patients(Tables(spark, source_dir)["encounters"])


def approx_los_quantiles(spark, source_dir):
    stays = _stays(spark, source_dir)
    return approximate.approx_los_quantiles(episodes.with_stay_measures(stays))


def approx_top_primary_codes(spark, source_dir, k: int = 20):
    return approximate.top_primary_codes(Tables(spark, source_dir)["diagnoses"], k)


def patient_identity_clusters(spark, source_dir):
    return identity.patient_identity_clusters(Tables(spark, source_dir)["patients"])


def readmission_risk_scores(spark, source_dir):
    return risk.readmission_risk_scores(_star(spark, source_dir).wide)


def care_episode_readmissions(spark, source_dir):
    return episodes.care_episode_readmissions(_stays(spark, source_dir))


def readmission_interval_distribution(spark, source_dir):
    return episodes.readmission_interval_distribution(_stays(spark, source_dir))


# Capacity and outcomes -------------------------------------------------------------
def bed_occupancy_monthly(spark, source_dir):
    return capacity.bed_occupancy_monthly(_stays(spark, source_dir), Tables(spark, source_dir)["departments"])


def long_stay_outliers(spark, source_dir):
    return capacity.long_stay_outliers(_stays(spark, source_dir))


def comorbidity_readmission_rates(spark, source_dir):
    return outcomes.comorbidity_readmission_rates(_stays(spark, source_dir), Tables(spark, source_dir)["diagnoses"])


def case_mix_adjusted_readmission(spark, source_dir):
    return outcomes.case_mix_adjusted_readmission(_star(spark, source_dir).wide)


def readmissions_hidden_by_duplicates(spark, source_dir):
    return outcomes.readmissions_hidden_by_duplicates(_stays(spark, source_dir), patient_identity_clusters(spark, source_dir))
