"""Dimensions of the star: patients, facilities, departments, diagnoses, dates, age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.dates import AGE_BAND_CODES, AGE_BANDS, date_key, month_name
from staylens.operators.keys import assign_keys
from staylens.operators.usable import single_version


def build_dimension(source: DataFrame, natural_key: str, key_name: str, attributes: list[str]) -> DataFrame:
    """Usable members of ``source`` numbered in natural-key order."""
    members = single_version(source, [natural_key])
    keyed = assign_keys(members, [natural_key], key_name)
    return keyed.select(key_name, natural_key, *attributes)


def dim_patient(patients: DataFrame) -> DataFrame:
    return build_dimension(
        patients, "patient_id", "patient_key", ["mrn", "birth_date", "gender", "insurance_type", "zip_code"]
    )


def dim_facility(facilities: DataFrame) -> DataFrame:
    return build_dimension(facilities, "facility_id", "facility_key", ["facility_name", "region"])


def dim_department(departments: DataFrame) -> DataFrame:
    return build_dimension(
        departments,
        "department_id",
        "department_key",
        ["facility_id", "department_name", "department_type", "bed_count"],
    )


def dim_diagnosis_primary(diagnoses: DataFrame) -> DataFrame:
    """Distinct (code, description) pairs used as primary diagnoses, compared exactly."""
    pairs = (
        diagnoses.where(F.col("is_primary") & F.col("icd10_code").isNotNull())
        .select("icd10_code", "diagnosis_description")
        .distinct()
    )
    keyed = assign_keys(pairs, ["icd10_code", "diagnosis_description"], "diagnosis_key")
    return keyed.select("diagnosis_key", "icd10_code", "diagnosis_description")


def described_codes(diagnoses: DataFrame) -> DataFrame:
    """Every code with its greatest description (binary order), NULL if none.

    The maximum of a string sorts its input and a distinct does not, so repeats are dropped first. The
    repartition keeps the optimizer from merging both into one aggregate.
    """
    pairs = diagnoses.where(F.col("icd10_code").isNotNull()).select("icd10_code", "diagnosis_description").distinct()
    codes = pairs.repartition("icd10_code").groupBy("icd10_code")
    return codes.agg(F.max("diagnosis_description").alias("diagnosis_description"))


def dim_diagnosis_all(diagnoses: DataFrame) -> DataFrame:
    """Every code, described and numbered in code order."""
    keyed = assign_keys(described_codes(diagnoses), ["icd10_code"], "diagnosis_key")
    return keyed.select("diagnosis_key", "icd10_code", "diagnosis_description")


def observed_dates(encounters: DataFrame, columns=("admit_date", "discharge_date")) -> DataFrame:
    """Distinct non-NULL dates of the given columns, in one scan."""
    return (
        encounters.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("date_value"))
        .where(F.col("date_value").isNotNull())
        .distinct()
    )


def calendar_parts(dates: DataFrame) -> DataFrame:
    d = F.col("date_value")
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("date_value"),
        F.year(d).cast("int").alias("calendar_year"),
        F.quarter(d).cast("int").alias("calendar_quarter"),
        F.month(d).cast("int").alias("month_number"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
    )


def dim_date_observed(encounters: DataFrame) -> DataFrame:
    """One row per date observed as an admission or a discharge."""
    return calendar_parts(observed_dates(encounters))


def calendar_days(encounters: DataFrame) -> DataFrame:
    """Every day from the first to the last observed stay date, both included.

    The bounds are one global aggregate; the exploded range is bounded by the
    span of dates, not by the number of rows.
    """
    dates = F.explode(F.array("admit_date", "discharge_date"))
    bounds = encounters.select(dates.alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date_value")
    )
    d = F.col("date_value")
    return days.select(
        d.alias("date_value"),
        date_key(d).alias("date_key"),
        F.year(d).cast("int").alias("calendar_year"),
        F.quarter(d).cast("int").alias("calendar_quarter"),
        F.month(d).cast("int").alias("month_number"),
        month_name(d).alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
    )


AGE_GROUP_SCHEMA = T.StructType(
    [
        T.StructField("age_group_key", T.IntegerType(), False),
        T.StructField("age_group_code", T.StringType(), False),
        T.StructField("age_group_label", T.StringType(), False),
        T.StructField("age_min", T.IntegerType(), False),
        T.StructField("age_max", T.IntegerType(), True),
    ]
)


def dim_age_group(spark: SparkSession) -> DataFrame:
    """The five age bands as a literal relation."""
    rows = [(key, code, label, low, high) for (key, label, low, high), code in zip(AGE_BANDS, AGE_BAND_CODES)]
    return spark.createDataFrame(rows, AGE_GROUP_SCHEMA)


DATE_ROLES = {"discharge": "discharge_date", "admit": "admit_date"}


def with_calendar(fact: DataFrame, calendar: DataFrame, role: str = "discharge") -> DataFrame:
    """Role-playing date join: calendar attributes of the discharge date (default)
    or the admit date, prefixed with the role. The calendar is bounded by the
    span of dates, so the optimizer broadcasts it under the size threshold."""
    date_column = DATE_ROLES[role]
    renamed = calendar.select(*[F.col(c).alias(f"{role}_{c}") for c in calendar.columns])
    joined = fact.join(renamed, fact[date_column] == renamed[f"{role}_date_value"], "left")
    return joined.drop(f"{role}_date_value")
