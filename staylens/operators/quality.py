"""Data-quality checks and profiles of the source tables.

Every declared constraint becomes a query that returns the offending rows or a
violation count. Row-level rules of one table are evaluated together in a
single scan with conditional counts; key and reference checks each need one
shuffle on the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.sources.contracts import ACCEPTED_ADMISSION_TYPES, CONTRACTS, SOURCE_TABLES, TableContract

BLANK = r"(?U)^\s*$"


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_string(contract: TableContract) -> Column:
    """The table key as a string, parts joined by '#'; NULL if a part is NULL."""
    parts = [F.col(k).cast("string") for k in contract.key]
    return parts[0] if len(parts) == 1 else F.concat(*[p for k in parts for p in (k, F.lit("#"))][:-1])


def key_label(contract: TableContract) -> str:
    return "+".join(contract.key)


def relations():
    for contract in CONTRACTS.values():
        for fk in contract.foreign_keys:
            yield contract.name, fk


# Listings of offending rows -------------------------------------------------
def check_not_null(sources: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name in SOURCE_TABLES:
        contract = CONTRACTS[name]
        df = sources[name]
        nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in contract.required]))
        rows = df.select(key_string(contract).alias("row_key"), F.explode(nulls).alias("column_name"))
        frames.append(
            rows.groupBy("column_name", "row_key")
            .agg(F.count(F.lit(1)).alias("null_rows"))
            .select(F.lit(name).alias("table_name"), "column_name", "row_key", "null_rows")
        )
    return union_all(frames)


def duplicate_keys(df: DataFrame, contract: TableContract) -> DataFrame:
    """Key values held by two or more rows, with their row and distinct-row counts.

    Rows are hash-partitioned on the key once; counting each distinct row and
    then each key reuses that partitioning.
    """
    keys = list(contract.key)
    per_row = df.repartition(*keys).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("row_count") > 1).select(
        key_string(contract).alias("key_value"), "row_count", "distinct_rows"
    )


def check_unique_keys(sources: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name in SOURCE_TABLES:
        dup = duplicate_keys(sources[name], CONTRACTS[name])
        frames.append(
            dup.select(
                F.lit(name).alias("table_name"),
                "key_value",
                "row_count",
                "distinct_rows",
                (F.col("distinct_rows") > 1).alias("conflicting"),
            )
        )
    return union_all(frames)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """References that match no parent key, with the number of child rows that hold them; NULL passes.

    Child rows are counted per reference before the join, so a frequent one is joined once.
    """
    references = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("child_rows"))
    parent_keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return references.join(parent_keys, column, "left_anti")


def check_foreign_keys(sources: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for child_name, fk in relations():
        missing = orphans(sources[child_name], fk.column, sources[fk.parent_table], fk.parent_column)
        frames.append(
            missing.select(
                F.lit(f"{child_name}.{fk.column}").alias("relation"),
                F.col(fk.column).cast("string").alias("missing_value"),
                "child_rows",
            )
        )
    return union_all(frames)


def check_lengths(sources: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name in SOURCE_TABLES:
        contract = CONTRACTS[name]
        df = sources[name]
        over = F.array_compact(
            F.array(
                *[
                    F.when(
                        F.length(F.col(c)) > width,
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(width).alias("width")),
                    )
                    for c, width in contract.widths.items()
                ]
            )
        )
        rows = df.select(F.inline(over))
        frames.append(
            rows.groupBy("column_name", "value", "width")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                "value",
                F.length("value").cast("int").alias("value_length"),
                F.col("width").cast("int").alias("width"),
                "rows",
            )
        )
    return union_all(frames)


def primary_counts(encounters: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per distinct encounter id of ``encounters``: distinct primary rows and
    distinct diagnosis rows. Diagnoses of unknown stays are ignored."""
    stays = encounters.select("encounter_id").distinct()
    rows = diagnoses.repartition("encounter_id").distinct()
    per_stay = rows.groupBy("encounter_id").agg(
        F.count_if(F.col("is_primary")).alias("primary_rows"), F.count(F.lit(1)).alias("diagnosis_rows")
    )
    joined = stays.join(per_stay, "encounter_id", "left")
    return joined.select(
        "encounter_id",
        F.coalesce("primary_rows", F.lit(0)).cast("long").alias("primary_rows"),
        F.coalesce("diagnosis_rows", F.lit(0)).cast("long").alias("diagnosis_rows"),
    )


def check_primary_diagnosis(sources: dict[str, DataFrame]) -> DataFrame:
    counts = primary_counts(sources["encounters"], sources["diagnoses"])
    return counts.where(F.col("primary_rows") != 1).withColumn(
        "problem", F.when(F.col("primary_rows") == 0, "none").otherwise("several")
    )


def row_rules() -> dict[str, Column]:
    """Business rules that one encounter row decides, true where broken; NULL inputs pass."""
    return {
        "discharge_before_admit": F.col("discharge_date") < F.col("admit_date"),
        "unaccepted_admission_type": ~F.col("admission_type").isin(*ACCEPTED_ADMISSION_TYPES),
    }


def admissions_before_birth(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """(patient_id, admit_date, stays) of admissions before the patient's latest recorded birth date.

    Stays are counted per patient and day first, so a frequent patient joins one row per day.
    """
    days = encounters.groupBy("patient_id", "admit_date").agg(F.count(F.lit(1)).alias("stays"))
    births = patients.groupBy("patient_id").agg(F.max("birth_date").alias("_latest_birth"))
    return days.join(births, "patient_id").where("_latest_birth > admit_date").drop("_latest_birth")


def check_row_rules(sources: dict[str, DataFrame]) -> DataFrame:
    encounters = sources["encounters"]
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in row_rules().items()]))
    early = admissions_before_birth(encounters, sources["patients"]).drop("stays")
    rows = encounters.select("encounter_id", F.explode(broken).alias("rule")).unionByName(
        encounters.join(early, ["patient_id", "admit_date"], "left_semi").select(
            "encounter_id", F.lit("admit_before_birth").alias("rule")
        )
    )
    return rows.groupBy("encounter_id", "rule").agg(F.count(F.lit(1)).alias("rows"))


# Rule totals ----------------------------------------------------------------
def _report_row(table: str, rule: str, column, count: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).cast("string").alias("column_name"),
        count.cast("long").alias("violation_count"),
    ]


def quality_report(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per rule with its violation count, every rule listed even at 0."""
    frames = []
    for name in SOURCE_TABLES:
        contract = CONTRACTS[name]
        df = sources[name]
        checks = [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in contract.required]
        checks += [(f"max_length:{c}", F.count_if(F.length(F.col(c)) > w)) for c, w in contract.widths.items()]
        if name == "encounters":
            checks += [(f"{r}:", F.count_if(rule)) for r, rule in row_rules().items()]
            stays = F.coalesce(F.sum("stays"), F.lit(0))
            early = admissions_before_birth(df, sources["patients"])
            frames.append(early.agg(*_report_row(name, "admit_before_birth", None, stays)))
        totals = df.agg(*[count.alias(f"c{i}") for i, (_, count) in enumerate(checks)])
        stacked = F.array(
            *[
                F.struct(
                    F.lit(label.split(":")[0]).alias("rule"),
                    F.lit(label.split(":")[1] or None).cast("string").alias("column_name"),
                    F.col(f"c{i}").cast("long").alias("violation_count"),
                )
                for i, (label, _) in enumerate(checks)
            ]
        )
        frames.append(totals.select(F.lit(name).alias("table_name"), F.inline(stacked)))
        dup = duplicate_keys(sources[name], contract)
        frames.append(dup.agg(*_report_row(name, "unique", key_label(contract), F.count(F.lit(1)))))
    for child_name, fk in relations():
        missing = orphans(sources[child_name], fk.column, sources[fk.parent_table], fk.parent_column)
        orphaned = F.coalesce(F.sum("child_rows"), F.lit(0))
        frames.append(missing.agg(*_report_row(child_name, "foreign_key", fk.column, orphaned)))
    primary = primary_counts(sources["encounters"], sources["diagnoses"]).agg(
        F.count_if(F.col("primary_rows") == 0).alias("none"), F.count_if(F.col("primary_rows") > 1).alias("several")
    )
    frames.append(primary.select(*_report_row("encounters", "no_primary", None, F.col("none"))))
    frames.append(primary.select(*_report_row("encounters", "several_primary", None, F.col("several"))))
    return union_all(frames)


def violations_by_table(report: DataFrame) -> DataFrame:
    return report.groupBy("table_name").agg(F.sum("violation_count").cast("long").alias("violation_count"))


# Profiles ----------------------------------------------------------------
def source_row_counts(sources: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name in SOURCE_TABLES:
        contract = CONTRACTS[name]
        df = sources[name]
        keys = list(contract.key)
        # Count rows per distinct row once; keys and totals follow from that.
        per_row = df.repartition(*keys).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        frames.append(
            per_key.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
            )
        )
    return union_all(frames)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct values, blank strings and length range.

    Columns are stacked into (column, value) pairs and counted per distinct
    value first, so a hot value is combined map-side and the final per-column
    aggregate sees one row per distinct value.
    """
    contract = CONTRACTS[name]
    string_cols = set(contract.string_columns)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit(c in string_cols).alias("is_string"))
            for c in contract.column_names
        ]
    )
    per_value = df.select(F.inline(pairs)).groupBy("column_name", "value", "is_string").agg(
        F.count(F.lit(1)).alias("_n")
    )
    value, is_string = F.col("value"), F.col("is_string")
    length = F.when(is_string, F.length(value))
    return per_value.groupBy("column_name").agg(
        F.lit(name).alias("table_name"),
        F.sum("_n").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.coalesce(F.sum(F.when(is_string & value.rlike(BLANK), F.col("_n"))), F.lit(0)).cast("long").alias("empty_count"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
    ).select("table_name", "column_name", "row_count", "null_count", "distinct_count", "empty_count", "min_length", "max_length")


def profile_sources(sources: dict[str, DataFrame]) -> DataFrame:
    return union_all([profile_table(name, sources[name]) for name in SOURCE_TABLES])


def profile_joins(sources: dict[str, DataFrame]) -> DataFrame:
    """Match rate and fan-out of each declared relation.

    Both sides are reduced to one row per key value before the full outer join,
    so a hot key costs one row, not its fan-out. The NULL reference group of the
    child never matches and stays as its own row.
    """
    frames = []
    for child_name, fk in relations():
        child = sources[child_name].groupBy(F.col(fk.column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        parent = (
            sources[fk.parent_table]
            .where(F.col(fk.parent_column).isNotNull())
            .groupBy(F.col(fk.parent_column).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_m"))
        )
        n, m = F.col("_n"), F.col("_m")
        stats = child.join(parent, "_v", "full").agg(
            F.coalesce(F.sum(n), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(m.isNotNull(), n)), F.lit(0)).alias("matched_rows"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), n)), F.lit(0)).alias("null_rows"),
            F.count(m).alias("parent_keys"),
            F.count_if(m.isNotNull() & n.isNull()).alias("unused_parent_keys"),
            F.max(F.when(n.isNotNull(), m)).alias("max_fanout"),
        )
        referenced = F.col("child_rows") - F.col("null_rows")
        frames.append(
            stats.select(
                F.lit(f"{child_name}.{fk.column}").alias("relation"),
                F.col("child_rows").cast("long").alias("child_rows"),
                F.col("matched_rows").cast("long").alias("matched_rows"),
                F.col("null_rows").cast("long").alias("null_rows"),
                F.when(referenced > 0, F.col("matched_rows") / referenced).alias("match_rate"),
                F.col("parent_keys").cast("long").alias("parent_keys"),
                F.col("unused_parent_keys").cast("long").alias("unused_parent_keys"),
                F.col("max_fanout").cast("long").alias("max_fanout"),
            )
        )
    return union_all(frames)
