"""Metric and report results equal their plain-SQL statements."""

import pytest

from staylens import catalog
from staylens.plans import plain_sql as ref
from tests.conftest import assert_same_rows, duck

CASES = {
    "age_at_admission": ref.AGE_AT_ADMISSION_SQL,
    "dim_patient_banded": ref.DIM_PATIENT_BANDED_SQL,
    "assign_surrogate_keys": ref.ASSIGN_SURROGATE_KEYS_SQL,
    "readmission_rate_monthly": ref.READMISSION_RATE_MONTHLY_SQL,
    "average_los_monthly": ref.AVERAGE_LOS_MONTHLY_SQL,
    "encounter_count_daily": ref.ENCOUNTER_COUNT_DAILY_SQL,
    "discharge_count_daily": ref.DISCHARGE_COUNT_DAILY_SQL,
    "readmission_count_monthly": ref.READMISSION_COUNT_MONTHLY_SQL,
    "kpi_summary": ref.KPI_SUMMARY_SQL,
    "los_by_department": ref.LOS_BY_DEPARTMENT_SQL,
    "readmission_breakdown": ref.READMISSION_BREAKDOWN_SQL,
    "encounter_detail": ref.ENCOUNTER_DETAIL_SQL,
    "recent_encounters": ref.RECENT_ENCOUNTERS_SQL,
    "overview_report": ref.OVERVIEW_REPORT_SQL,
    "readmission_report": ref.READMISSION_REPORT_SQL,
    "los_report": ref.LOS_REPORT_SQL,
    "cohort_report": ref.COHORT_REPORT_SQL,
    "rank_cohorts": ref.RANK_COHORTS_SQL,
    "drill_down": ref.DRILL_DOWN_SQL,
    "diagnosis_age_matrix": ref.DIAGNOSIS_AGE_MATRIX_SQL,
    "slice_star": ref.SLICE_STAR_SQL,
    "weighted_los": ref.WEIGHTED_LOS_SQL,
    "measures_by_date_role": ref.MEASURES_BY_DATE_ROLE_SQL,
    "facility_scorecard": ref.FACILITY_SCORECARD_SQL,
    "frequent_readmitters": ref.FREQUENT_READMITTERS_SQL,
    "department_diagnosis_readmission": ref.DEPARTMENT_DIAGNOSIS_READMISSION_SQL,
    "inpatient_readmission_rate": ref.INPATIENT_READMISSION_RATE_SQL,
    "reconcile_report_totals": ref.RECONCILE_REPORT_TOTALS_SQL,
    "build_star_rebuild": ref.BUILD_STAR_REBUILD_SQL,
    "build_star_insert_missing": ref.BUILD_STAR_INSERT_MISSING_SQL,
    "build_star_upsert": ref.BUILD_STAR_UPSERT_SQL,
    "star_row_counts": ref.STAR_ROW_COUNTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    con = duck(sf001)
    assert_same_rows(getattr(catalog, name)(spark, sf001), con, CASES[name])
