"""Declared contracts of the five source tables.

A contract names each column with its Spark type, the table key, the required
columns, the declared string widths and the foreign keys. Checks in
``staylens.operators.quality`` turn each declaration into a query that returns
offending rows; nothing is enforced by the storage layer.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    # SQL literals of the columns that a new row may leave out.
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [c for c in self.column_names if c not in self.nullable]

    @property
    def string_columns(self) -> list[str]:
        return [c for c, t in self.columns if t == "string"]


# Declared string widths of the source DDL, in characters.
WIDTHS = {
    "facility_name": 100,
    "region": 50,
    "department_name": 100,
    "department_type": 50,
    "patient_id": 20,
    "mrn": 20,
    "gender": 1,
    "insurance_type": 50,
    "zip_code": 10,
    "encounter_id": 20,
    "admission_type": 20,
    "discharge_disposition": 50,
    "icd10_code": 10,
    "diagnosis_description": 200,
}

# Admission types the business rules accept, compared exactly.
ACCEPTED_ADMISSION_TYPES = ("Emergency", "Elective", "Urgent", "Newborn", "Trauma")


def _widths(columns):
    return {c: WIDTHS[c] for c, t in columns if t == "string" and c in WIDTHS}


_FACILITIES = (("facility_id", "bigint"), ("facility_name", "string"), ("region", "string"))
_DEPARTMENTS = (
    ("department_id", "bigint"),
    ("facility_id", "bigint"),
    ("department_name", "string"),
    ("department_type", "string"),
    ("bed_count", "int"),
)
_PATIENTS = (
    ("patient_id", "string"),
    ("mrn", "string"),
    ("birth_date", "date"),
    ("gender", "string"),
    ("insurance_type", "string"),
    ("zip_code", "string"),
)
_ENCOUNTERS = (
    ("encounter_id", "string"),
    ("patient_id", "string"),
    ("facility_id", "bigint"),
    ("department_id", "bigint"),
    ("admit_date", "date"),
    ("discharge_date", "date"),
    ("admission_type", "string"),
    ("discharge_disposition", "string"),
)
_DIAGNOSES = (
    ("encounter_id", "string"),
    ("diagnosis_sequence", "int"),
    ("icd10_code", "string"),
    ("diagnosis_description", "string"),
    ("is_primary", "boolean"),
)

CONTRACTS: dict[str, TableContract] = {
    "facilities": TableContract("facilities", _FACILITIES, ("facility_id",), widths=_widths(_FACILITIES)),
    "departments": TableContract(
        "departments",
        _DEPARTMENTS,
        ("department_id",),
        widths=_widths(_DEPARTMENTS),
        foreign_keys=(ForeignKey("facility_id", "facilities", "facility_id"),),
    ),
    "patients": TableContract("patients", _PATIENTS, ("patient_id",), widths=_widths(_PATIENTS)),
    "encounters": TableContract(
        "encounters",
        _ENCOUNTERS,
        ("encounter_id",),
        nullable=("discharge_date",),
        widths=_widths(_ENCOUNTERS),
        foreign_keys=(
            ForeignKey("patient_id", "patients", "patient_id"),
            ForeignKey("facility_id", "facilities", "facility_id"),
            ForeignKey("department_id", "departments", "department_id"),
        ),
    ),
    "diagnoses": TableContract(
        "diagnoses",
        _DIAGNOSES,
        ("encounter_id", "diagnosis_sequence"),
        widths=_widths(_DIAGNOSES),
        foreign_keys=(ForeignKey("encounter_id", "encounters", "encounter_id"),),
    ),
}

SOURCE_TABLES = tuple(CONTRACTS)

# The encounter columns a feed line carries, in table order.
ENCOUNTER_COLUMNS = tuple(c for c, _ in _ENCOUNTERS)
