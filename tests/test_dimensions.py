"""The dimension of all diagnosis codes."""

from staylens.operators.dimensions import described_codes, dim_diagnosis_all

# Made up for the test.
ROWS = [("B", "x"), ("A", None), ("B", "y"), ("B", "x"), (None, "z"), ("C", None), ("C", "w")]


def test_each_code_has_its_greatest_description(spark):
    diagnoses = spark.createDataFrame(ROWS, "icd10_code string, diagnosis_description string")
    assert sorted(map(tuple, dim_diagnosis_all(diagnoses).collect())) == [(1, "A", None), (2, "B", "y"), (3, "C", "w")]


def test_diagnoses_are_not_sorted_to_find_the_codes(spark):
    """The aggregate next to the source hashes its rows; a sorting one would hold a whole file split in memory."""
    diagnoses = spark.createDataFrame(ROWS, "icd10_code string, diagnosis_description string")
    plan = described_codes(diagnoses)._jdf.queryExecution().executedPlan().toString()
    nearest = [line for line in plan.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate(" in nearest
