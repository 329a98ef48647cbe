"""Usable rows and primary diagnoses, found with one sort per table."""

import pytest

from staylens.operators.diagnoses import primary_rows
from staylens.operators.episodes import with_readmission_any
from staylens.operators.star import StarBuilder, StarOptions
from staylens.operators.usable import single_version
from staylens.sources.contracts import CONTRACTS, SOURCE_TABLES

# Made up for the test.
ROWS = [("a", 1, None), ("a", 1, None), ("b", 1, "x"), ("b", 1, None), ("c", None, None), (None, 2, "y"), (None, 2, "y"), ("d", 1, "x"), ("d", 2, "x")]
DIAGNOSES = [
    ("s1", 1, "A", "x", True), ("s1", 1, "A", "x", True), ("s2", 1, "A", "x", True), ("s2", 2, "B", None, True),
    ("s3", 1, None, None, True), ("s4", 1, "A", "x", False),
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines()


def test_usable_rows(spark):
    df = spark.createDataFrame(ROWS, "k string, n int, t string")
    assert set(map(tuple, single_version(df, ["k"]).collect())) == {("a", 1, None), ("c", None, None), (None, 2, "y")}
    assert single_version(df, ["k"]).count() == 3


def test_usable_rows_are_not_collected_in_a_hash_table(spark):
    plan = _plan(single_version(spark.createDataFrame(ROWS, "k string, n int, t string"), ["k"]))
    assert not [line for line in plan if "HashAggregate" in line] and len([line for line in plan if "- Sort " in line]) == 1


def test_primary_rows(spark):
    df = spark.createDataFrame(DIAGNOSES, "encounter_id string, diagnosis_sequence int, icd10_code string, diagnosis_description string, is_primary boolean")
    assert set(map(tuple, primary_rows(df).collect())) == {("s1", 1, "A", "x"), ("s2", 2, None, None), ("s3", 1, None, None)}
    assert not [line for line in _plan(primary_rows(df)) if "HashAggregate" in line]


@pytest.mark.parametrize("output", ["fact", "star_view", "fact_insert_missing"])
def test_readmissions_do_not_attach_the_diagnoses_again(spark, output):
    sources = {n: spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in CONTRACTS[n].columns)) for n in SOURCE_TABLES}
    made = getattr(StarBuilder(sources, StarOptions()), output)
    plan = (made() if callable(made) else made)._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "max(icd10_code" in line]) == 1


def test_readmission_days_are_not_collected_in_a_hash_table(spark):
    # Made-up stays: one patient with repeated days, before 1970 too, and one without a discharge.
    rows = [("a", "1969-12-01", "1969-12-05"), ("a", "1969-12-01", "1969-12-05"), ("a", "1970-01-04", "1970-01-04"), ("a", "1970-02-03", None), ("b", "1970-01-05", None)]
    stays = spark.createDataFrame(rows, "patient_id string, admit string, discharge string").selectExpr(
        "patient_id", "date(admit) AS admit_date", "date(discharge) AS discharge_date"
    )
    flagged = with_readmission_any(stays)
    got = flagged.selectExpr("patient_id", "string(admit_date)", "string(first_readmit_date)", "readmission_30d_flag").collect()
    want = [("a", "1969-12-01", "1970-01-04", 1)] * 2 + [("a", "1970-01-04", "1970-02-03", 1), ("a", "1970-02-03", None, 0), ("b", "1970-01-05", None, 0)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert not [line for line in _plan(flagged) if "HashAggregate" in line]
