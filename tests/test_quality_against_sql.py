"""Quality listings equal their plain-SQL statements, on regular and odd data."""

import os

import pytest

from staylens import catalog
from staylens.operators import plain_sql as ref
from tests.conftest import DATA_DIR, assert_same_rows, duck

CASES = {
    "check_primary_diagnosis": ref.CHECK_PRIMARY_DIAGNOSIS_SQL,
    "check_row_rules": ref.CHECK_ROW_RULES_SQL,
    "check_foreign_keys": ref.CHECK_FOREIGN_KEYS_SQL,
    "check_unique_keys": ref.CHECK_UNIQUE_KEYS_SQL,
    "source_row_counts": ref.SOURCE_ROW_COUNTS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_quality_matches_sql(spark, name, scale):
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    source = os.path.join(DATA_DIR, scale)
    assert_same_rows(getattr(catalog, name)(spark, source), duck(source), CASES[name])


def test_quality_report_totals_agree_with_listings(spark, sf001):
    report = {(r.table_name, r.rule, r.column_name): r.violation_count
              for r in catalog.quality_report(spark, sf001).collect()}
    primary = catalog.check_primary_diagnosis(spark, sf001).groupBy("problem").count().collect()
    by_problem = {r.problem: r["count"] for r in primary}
    assert report[("encounters", "no_primary", None)] == by_problem.get("none", 0)
    assert report[("encounters", "several_primary", None)] == by_problem.get("several", 0)
    unique = catalog.check_unique_keys(spark, sf001).groupBy("table_name").count().collect()
    for r in unique:
        key = [k for k in report if k[0] == r.table_name and k[1] == "unique"][0]
        assert report[key] == r["count"]
    orphans = catalog.check_foreign_keys(spark, sf001).groupBy("relation").sum("child_rows").collect()
    for r in orphans:
        table, column = r.relation.split(".")
        assert report[(table, "foreign_key", column)] == r["sum(child_rows)"]
    loaded = catalog.load_sources(spark, sf001).collect()
    assert {r.table_name for r in loaded} == {"facilities", "departments", "patients", "encounters", "diagnoses"}
    assert all(r.loaded is False for r in loaded)


MORE = {
    "profile_sources": ref.PROFILE_SOURCES_SQL,
    "check_not_null": ref.CHECK_NOT_NULL_SQL,
    "check_lengths": ref.CHECK_LENGTHS_SQL,
    "profile_joins": ref.PROFILE_JOINS_SQL,
    "quality_report": ref.QUALITY_REPORT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MORE))
def test_profiles_match_sql(spark, name, scale):
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    source = os.path.join(DATA_DIR, scale)
    assert_same_rows(getattr(catalog, name)(spark, source), duck(source), MORE[name])
