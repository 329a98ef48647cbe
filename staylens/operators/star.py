"""The encounter-grain fact and its flattened star view.

``StarBuilder`` composes the operators of this package into one lazy plan per
output. Options select the readmission rule and which diagnosis dimension the
fact refers to; the dimensions are built once per builder, so a job that needs
several outputs numbers every dimension once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import age_at, age_band, age_band_key, date_key
from staylens.operators import dimensions as dims
from staylens.operators.diagnoses import attach_primary_diagnosis
from staylens.operators.episodes import (
    distinct_stays,
    with_readmission_any,
    with_readmission_next,
    with_stay_measures,
)
from staylens.operators.keys import assign_keys

FACT_COLUMNS = [
    "encounter_id",
    "patient_key",
    "admit_date_key",
    "discharge_date_key",
    "facility_key",
    "department_key",
    "diagnosis_key",
    "age_group",
    "admit_date",
    "discharge_date",
    "length_of_stay_days",
    "encounter_count",
    "discharge_count",
    "index_discharge_flag",
    "readmission_30d_flag",
    "readmission_count_30d",
]

STAR_VIEW_COLUMNS = [
    "encounter_id",
    "admit_date",
    "discharge_date",
    "facility_name",
    "region",
    "department_name",
    "department_type",
    "icd10_code",
    "diagnosis_description",
    "age_group",
    "gender",
    "insurance_type",
    "zip_code",
    "length_of_stay_days",
    "discharge_count",
    "readmission_30d_flag",
]


@dataclass(frozen=True)
class StarOptions:
    """``rule``: 'any' (any admission in the window) or 'next' (the next admission only)."""

    rule: str = "any"
    readmission_days: int = 30


def with_fact_columns(flagged: DataFrame) -> DataFrame:
    """Add the date keys and the readmission count to keyed stays with their readmission flag."""
    return flagged.withColumns(
        {
            "admit_date_key": date_key("admit_date"),
            "discharge_date_key": date_key("discharge_date"),
            "readmission_count_30d": F.col("readmission_30d_flag"),
        }
    )


class StarBuilder:
    def __init__(self, sources: dict[str, DataFrame], options: StarOptions = StarOptions()):
        self.sources = sources
        self.options = options

    # Dimensions -----------------------------------------------------------
    @cached_property
    def dim_patient(self) -> DataFrame:
        return dims.dim_patient(self.sources["patients"])

    @cached_property
    def dim_facility(self) -> DataFrame:
        return dims.dim_facility(self.sources["facilities"])

    @cached_property
    def dim_department(self) -> DataFrame:
        return dims.dim_department(self.sources["departments"])

    @cached_property
    def dim_diagnosis_primary(self) -> DataFrame:
        return dims.dim_diagnosis_primary(self.sources["diagnoses"])

    @cached_property
    def dim_diagnosis_all(self) -> DataFrame:
        return dims.dim_diagnosis_all(self.sources["diagnoses"])

    @cached_property
    def dim_date_observed(self) -> DataFrame:
        return dims.dim_date_observed(self.sources["encounters"])

    # Stays ----------------------------------------------------------------
    @cached_property
    def distinct_stays(self) -> DataFrame:
        return distinct_stays(self.sources["encounters"])

    @cached_property
    def _members(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Facilities, departments and patients with what the stays take from them."""
        patients = self.dim_patient.select(
            "patient_id", "patient_key", "birth_date", "gender", "insurance_type", "zip_code"
        )
        facilities = self.dim_facility.select("facility_id", "facility_key", "facility_name", "region")
        departments = self.dim_department.select(
            "department_id", "department_key", "department_name", "department_type"
        )
        return facilities, departments, patients

    def _with_members(self, stays: DataFrame) -> DataFrame:
        facilities, departments, patients = self._members
        return stays.join(facilities, "facility_id").join(departments, "department_id").join(patients, "patient_id")

    @cached_property
    def stay_dates(self) -> DataFrame:
        """Patient and dates of the stays in usable facilities and departments.

        Patients are not looked up: readmissions are found within one patient, so the
        days of an unusable one are never asked for.
        """
        facilities, departments, _ = self._members
        stays = self.distinct_stays.join(facilities.select("facility_id"), "facility_id")
        stays = stays.join(departments.select("department_id"), "department_id")
        return stays.select("patient_id", "admit_date", "discharge_date")

    @cached_property
    def stays(self) -> DataFrame:
        """Usable stays whose patient, facility and department are usable, with
        every attribute the fact and the star view need."""
        return self._with_attributes(self.distinct_stays)

    def _with_attributes(self, stays: DataFrame) -> DataFrame:
        stays = self._with_members(attach_primary_diagnosis(stays, self.sources["diagnoses"]))
        age = age_at("birth_date", "admit_date")
        return with_stay_measures(stays).withColumns(
            {"age_at_admit": age, "age_group": age_band(age), "age_group_key": age_band_key(age)}
        )

    def _with_flags(self, stays: DataFrame) -> DataFrame:
        days = self.options.readmission_days
        if self.options.rule == "next":
            return with_readmission_next(stays, days)
        if self.options.rule == "any":
            return with_readmission_any(stays, days, dates=self.stay_dates)
        raise ValueError(f"unknown readmission rule {self.options.rule!r}")

    @cached_property
    def keyed(self) -> DataFrame:
        """Fact stays with the key of their single primary (code, description) pair."""
        diag = self.dim_diagnosis_primary
        stays = self.stays
        keyed = stays.join(
            diag.select(
                F.col("icd10_code").alias("_dcode"),
                F.col("diagnosis_description").alias("_ddesc"),
                "diagnosis_key",
            ),
            (stays["icd10_code"] == F.col("_dcode")) & stays["diagnosis_description"].eqNullSafe(F.col("_ddesc")),
            "left",
        ).drop("_dcode", "_ddesc")
        return keyed.withColumns(
            {
                "dim_icd10_code": F.when(F.col("diagnosis_key").isNotNull(), F.col("icd10_code")),
                "dim_diagnosis_description": F.when(
                    F.col("diagnosis_key").isNotNull(), F.col("diagnosis_description")
                ),
            }
        )

    @cached_property
    def wide(self) -> DataFrame:
        """One row per fact stay with keys, measures, flags and attributes."""
        return with_fact_columns(self._with_flags(self.keyed))

    @cached_property
    def fact(self) -> DataFrame:
        return self.wide.select(*FACT_COLUMNS)

    @cached_property
    def star_view(self) -> DataFrame:
        """The fact with attributes looked up by key; diagnosis attributes are
        those of the diagnosis dimension, NULL when the stay has no key."""
        renamed = {"icd10_code": "dim_icd10_code", "diagnosis_description": "dim_diagnosis_description"}
        return self.wide.select(*[F.col(renamed.get(c, c)).alias(c) for c in STAR_VIEW_COLUMNS])

    # Alternative layouts ----------------------------------------------------
    def fact_insert_missing(self, stored: DataFrame | None = None) -> DataFrame:
        """Fact of the append-only layout: all-codes diagnosis dimension, age-band
        key, admission type and disposition.

        Stays in ``stored`` are left out before anything is looked up for them; the
        others still find their readmissions among all stays.
        """
        diag = self.dim_diagnosis_all.select(F.col("icd10_code").alias("_dcode"), "diagnosis_key")
        stays = self.stays
        if stored is not None:
            new = self.distinct_stays.join(stored.select("encounter_id"), "encounter_id", "left_anti")
            stays = self._with_attributes(new)
        keyed = stays.join(diag, stays["icd10_code"] == F.col("_dcode"), "left").drop("_dcode")
        flagged = with_readmission_any(keyed, self.options.readmission_days, dates=self.stay_dates)
        return flagged.select(
            "encounter_id",
            "patient_key",
            date_key("admit_date").alias("admit_date_key"),
            date_key("discharge_date").alias("discharge_date_key"),
            "facility_key",
            "department_key",
            "diagnosis_key",
            "age_group_key",
            "length_of_stay_days",
            "encounter_count",
            "discharge_count",
            "index_discharge_flag",
            "readmission_30d_flag",
            F.col("readmission_30d_flag").alias("readmission_count_30d"),
            "admission_type",
            "discharge_disposition",
        )

    @cached_property
    def dim_patient_banded(self) -> DataFrame:
        """One row per (patient, age band seen at an admission) over the fact stays."""
        seen = self.stays.select("patient_id", "age_group", "gender", "insurance_type", "zip_code").distinct()
        keyed = assign_keys(seen, ["patient_id", "age_group"], "patient_key")
        return keyed.select(
            "patient_key",
            "patient_id",
            "age_group",
            "gender",
            "insurance_type",
            "zip_code",
            F.lit(1).cast("int").alias("is_current"),
        )

    def fact_snapshot(self) -> DataFrame:
        """Fact of the snapshot layout: closed stays with exactly one primary row,
        patient keys at patient-by-age-band grain."""
        stays = self.keyed.where(F.col("discharge_date").isNotNull() & (F.col("primary_rows") == 1)).drop(
            "patient_key"
        )
        banded = self.dim_patient_banded.select(
            "patient_id", F.col("age_group").alias("_band"), F.col("patient_key")
        )
        keyed = stays.join(
            banded,
            (stays["patient_id"] == banded["patient_id"]) & stays["age_group"].eqNullSafe(F.col("_band")),
        ).drop(banded["patient_id"]).drop("_band")
        flagged = with_readmission_any(keyed, self.options.readmission_days)
        return flagged.select(
            "encounter_id",
            "patient_key",
            "facility_key",
            "department_key",
            "diagnosis_key",
            "admit_date",
            "discharge_date",
            "length_of_stay_days",
            "encounter_count",
            "discharge_count",
            "readmission_30d_flag",
        )
