"""Whole jobs that validate, build and publish table sets."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.dates import date_of_key
from staylens.operators import quality
from staylens.operators.dimensions import dim_age_group
from staylens.operators.episodes import with_readmission_any
from staylens.operators.keys import assign_keys
from staylens.operators.star import StarBuilder, StarOptions
from staylens.plans import refresh
from staylens.plans.metrics import kpi_summary
from staylens.sources.contracts import CONTRACTS, SOURCE_TABLES
from staylens.sources.csv import apply_contract, conversion_violations, read_csv
from staylens.sources.feed import DELIVERY
from staylens.session import reliable_checkpoint, write_stage
from staylens.sources.sinks import (
    TargetExistsError,
    current_run,
    duplicate_source_keys,
    insert_missing,
    keep_surrogate_keys,
    publish,
    read_published,
    snapshot_path,
    upsert,
)

LOAD_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("violation_count", T.LongType(), False),
        T.StructField("loaded", T.BooleanType(), False),
    ]
)


def load_sources(sources: dict[str, DataFrame], target: str | None = None) -> DataFrame:
    """Validate all five tables, then publish all of them or none.

    The quality report is computed for every table before anything is written;
    the per-table totals (five numbers) decide the load. When any rule is
    violated nothing is written and the previously published tables stay
    current. Rerunning on the same input gives the same rows.
    """
    spark = next(iter(sources.values())).sparkSession
    report = write_quality_report(quality.quality_report(sources), target) if target else quality.quality_report(sources)
    violations = quality.violations_by_table(report)
    counts = quality.union_all(
        [sources[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in SOURCE_TABLES]
    )
    totals = {r["table_name"]: (r["row_count"], r["violation_count"] or 0)
              for r in counts.join(violations, "table_name", "left").collect()}
    ok = all(totals[n][1] == 0 for n in SOURCE_TABLES)
    if ok and target is not None:
        publish({n: sources[n] for n in SOURCE_TABLES}, target, reset=True, order=list(SOURCE_TABLES))
    rows = [(n, int(totals[n][0]), int(totals[n][1]), ok) for n in SOURCE_TABLES]
    return spark.createDataFrame(rows, LOAD_RESULT_SCHEMA)


def write_quality_report(report: DataFrame, target: str) -> DataFrame:
    """Store the rule report under ``target`` and return the stored copy, so the
    decision to load reads exactly what was written."""
    spark = report.sparkSession
    path = f"{target.rstrip('/')}/quality_reports/{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_star_rebuild(sources: dict[str, DataFrame], target: str, reset: bool = False) -> DataFrame:
    """Whole rebuild with the next-admission rule.

    Writes the five dimensions, then the fact, then its validation totals, and
    commits them together; refuses when the target holds published tables
    unless ``reset``. Returns the published fact, read back from storage.
    """
    star = StarBuilder(sources, StarOptions(rule="next"))
    tables = {
        "dim_patient": star.dim_patient,
        "dim_facility": star.dim_facility,
        "dim_department": star.dim_department,
        "dim_diagnosis": star.dim_diagnosis_primary,
        "dim_date": star.dim_date_observed,
        "fact_encounter_outcomes": star.fact,
    }
    spark = star.sources["encounters"].sparkSession
    if not reset and current_run(spark, target) is not None:
        raise TargetExistsError(f"{target} already holds published tables; pass reset=True to replace them")
    # Totals are computed from the fact as written, after every other table.
    run = publish(tables, target, reset=reset, order=list(tables), commit=False)
    fact = spark.read.parquet(snapshot_path(target, run, "fact_encounter_outcomes"))
    publish({"validation_totals": kpi_summary(fact)}, target, run_id=run, reset=True, tables_before=list(tables))
    return read_published(spark, target, "fact_encounter_outcomes")


def star_totals(fact: DataFrame) -> DataFrame:
    """Validation totals reported after a build."""
    return kpi_summary(fact)


# Patients come last: their age bands are taken from stays that already hold the merged keys.
SNAPSHOT_DIMENSIONS = (
    ("dim_facility", "dim_facility", ["facility_id"], "facility_key"),
    ("dim_department", "dim_department", ["department_id"], "department_key"),
    ("dim_diagnosis", "dim_diagnosis_primary", ["icd10_code", "diagnosis_description"], "diagnosis_key"),
    ("dim_patient", "dim_patient_banded", ["patient_id", "age_group"], "patient_key"),
)

APPENDED_DIMENSIONS = (
    ("dim_patient", "dim_patient", ["patient_id"], "patient_key"),
    ("dim_facility", "dim_facility", ["facility_id"], "facility_key"),
    ("dim_department", "dim_department", ["department_id"], "department_key"),
    ("dim_diagnosis", "dim_diagnosis_all", ["icd10_code"], "diagnosis_key"),
)


def _with_history_flags(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Recompute the readmission flag over stored and new stays together."""
    owners = patients.select("patient_key", "patient_id")
    flagged = with_readmission_any(fact.drop("readmission_30d_flag").join(owners, "patient_key"))
    return flagged.select(*fact.columns)


def build_star_upsert(sources: dict[str, DataFrame], target: str) -> DataFrame:
    """Snapshot job: merge the sources into the patient-by-age-band star.

    Matched rows are updated (a NULL replaces a value), new rows inserted and
    rows missing from the source kept; stored surrogate keys survive and new
    keys follow the largest. The fact is looked up against the merged
    dimensions, and readmission flags are recomputed over the full history.
    Duplicate source keys are rejected before anything is written.
    """
    spark = sources["encounters"].sparkSession
    star = StarBuilder(sources)
    has_previous = current_run(spark, target) is not None
    tables = {}
    for name, attr, keys, key_name in SNAPSHOT_DIMENSIONS:
        fresh = getattr(star, attr)
        if duplicate_source_keys(fresh, keys):
            raise ValueError(f"duplicate source keys in {name}")
        if has_previous:
            stored = read_published(spark, target, name)
            merged = keep_surrogate_keys(upsert(stored, fresh.select(*stored.columns), keys), stored, keys, key_name)
            merged = reliable_checkpoint(merged.select(*stored.columns))
            star.__dict__[attr] = merged
        tables[name] = getattr(star, attr)
    fact = star.fact_snapshot()
    if has_previous:
        stored_fact = read_published(spark, target, "fact_encounter_outcomes")
        merged = upsert(stored_fact, fact.select(*stored_fact.columns), ["encounter_id"])
        fact = _with_history_flags(merged, tables["dim_patient"])
    tables["fact_encounter_outcomes"] = fact
    run = publish(tables, target, reset=True, order=list(tables))
    return spark.read.parquet(snapshot_path(target, run, "fact_encounter_outcomes"))


def _with_stored_returns(new: DataFrame, stored: DataFrame, encounters: DataFrame) -> DataFrame:
    """Also flag new fact rows whose return is a stored stay that this run's source lacks.

    Stays of the source count with the dates they have there, so a corrected stay isn't looked up by its old ones.
    """
    gone = stored.join(encounters.select("encounter_id").distinct(), "encounter_id", "left_anti")
    days = new.select("encounter_id", "patient_key", "admit_date_key", "discharge_date_key", F.lit(True).alias("_new")).unionByName(
        gone.select("encounter_id", "patient_key", "admit_date_key", "discharge_date_key", F.lit(False).alias("_new"))
    )
    dated = days.withColumns({c: date_of_key(f"{c}_key") for c in ("admit_date", "discharge_date")})
    found = with_readmission_any(dated, patient="patient_key").where("_new AND readmission_30d_flag = 1").select("encounter_id", F.lit(1).alias("_found"))
    flag = F.greatest("readmission_30d_flag", F.coalesce("_found", F.lit(0)))
    return new.join(found, "encounter_id", "left").withColumns({"readmission_30d_flag": flag, "readmission_count_30d": flag}).select(*new.columns)


def build_star_insert_missing(sources: dict[str, DataFrame], target: str) -> DataFrame:
    """Append-only job: add new members and fact rows, never change stored rows.

    The sources may hold all stays or only new ones; a new stay's return is looked for among both and
    the stored stays. A stored fact row keeps its flag as written even when a later readmission
    arrives. Only new rows are written, and a second run on the same input adds none.
    """
    spark = sources["encounters"].sparkSession
    star = StarBuilder(sources)
    has_previous = current_run(spark, target) is not None
    tables = {}
    for name, attr, keys, key_name in APPENDED_DIMENSIONS:
        if has_previous:
            # New members continue after the largest stored key, and the fact is looked up in the result.
            stored = read_published(spark, target, name)
            new = insert_missing(stored, getattr(star, attr), keys).drop(key_name)
            top = stored.agg(F.max(key_name)).first()[0] or 0
            tables[name] = reliable_checkpoint(assign_keys(new, keys, key_name, start_after=top).select(*stored.columns))
            star.__dict__[attr] = stored.unionByName(tables[name])
        else:
            tables[name] = getattr(star, attr)
    fresh = {
        "dim_age_group": (dim_age_group(spark), ["age_group_key"]),
        "dim_date": (star.dim_date_observed, ["date_value"]),
    }
    for name, (df, keys) in fresh.items():
        tables[name] = df
        if has_previous:
            stored = read_published(spark, target, name)
            tables[name] = insert_missing(stored, df.select(*stored.columns), keys)
    if has_previous:
        stored = read_published(spark, target, "fact_encounter_outcomes")
        # Stored once, as the new rows are read both to find returns and to receive them.
        new = write_stage(star.fact_insert_missing(stored).select(*stored.columns), "new-facts")
        tables["fact_encounter_outcomes"] = _with_stored_returns(new, stored, sources["encounters"])
    else:
        tables["fact_encounter_outcomes"] = star.fact_insert_missing()
    publish(tables, target, reset=True, order=list(tables), appended=list(tables) if has_previous else [])
    return read_published(spark, target, "fact_encounter_outcomes")


def refresh_encounters_from_feed(encounters: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Upsert the parsed feed into encounters and publish the result as a new snapshot.

    The target keeps the state, the ledger of applied deliveries and the ids
    held out of the base for conflicting rows. A rerun applies only deliveries
    missing from the ledger; because the merge keeps the line with the largest
    order key, a rerun without new deliveries, or after a stop, changes nothing.
    """
    spark = encounters.sparkSession
    lines = refresh.applicable_lines(feed)
    if current_run(spark, target) is not None:
        state = read_published(spark, target, "encounters_state")
        ledger = read_published(spark, target, "applied_deliveries")
        # Only the first delivery of a file name counts, also when a later run brings it again.
        lines = lines.join(ledger.select("file_name").distinct(), "file_name", "left_anti")
        ledger = ledger.unionByName(lines.select(*DELIVERY).distinct())
    else:
        state = refresh.base_state(encounters)
        ledger = lines.select(*DELIVERY).distinct()
    run = publish(
        {
            "encounters_state": refresh.merge_state(state, lines),
            "applied_deliveries": ledger,
            "quarantined_ids": refresh.conflicting_ids(encounters),
        },
        target,
        reset=True,
    )
    return spark.read.parquet(snapshot_path(target, run, "encounters_state")).select(*refresh.OUTPUT_COLUMNS)


def load_csv_sources(spark: SparkSession, paths: dict[str, str], target: str | None = None) -> DataFrame:
    """Read the five source CSV files, type them by contract and load them all or none.

    Conversion failures count as violations of their table, next to the rules of
    the quality report; nothing is written unless every count is zero.
    """
    typed = {n: apply_contract(read_csv(spark, paths[n], CONTRACTS[n]), CONTRACTS[n]) for n in SOURCE_TABLES}
    sources = {n: df.drop("_bad_columns") for n, df in typed.items()}
    converts = quality.union_all([conversion_violations(df, n) for n, df in typed.items()])
    report = quality.quality_report(sources).unionByName(converts)
    totals = {r["table_name"]: r["violation_count"] for r in quality.violations_by_table(report).collect()}
    counts = {r["table_name"]: r["row_count"] for r in quality.union_all(
        [sources[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in SOURCE_TABLES]
    ).collect()}
    ok = all((totals.get(n) or 0) == 0 for n in SOURCE_TABLES)
    if ok and target is not None:
        publish(sources, target, reset=True, order=list(SOURCE_TABLES))
    rows = [(n, int(counts[n]), int(totals.get(n) or 0), ok) for n in SOURCE_TABLES]
    return spark.createDataFrame(rows, LOAD_RESULT_SCHEMA)
