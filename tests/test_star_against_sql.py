"""Spark results equal the plain-SQL statements of the same results."""

import pytest

from staylens import catalog
from staylens.operators import plain_sql as ref
from tests.conftest import assert_same_rows, duck

CASES = {
    "dim_date_observed": ref.DIM_DATE_OBSERVED_SQL,
    "calendar_days": ref.CALENDAR_DAYS_SQL,
    "dim_patient": ref.DIM_PATIENT_SQL,
    "dim_facility": ref.DIM_FACILITY_SQL,
    "dim_department": ref.DIM_DEPARTMENT_SQL,
    "dim_diagnosis_primary": ref.DIM_DIAGNOSIS_PRIMARY_SQL,
    "dim_diagnosis_all": ref.DIM_DIAGNOSIS_ALL_SQL,
    "stay_measures": ref.STAY_MEASURES_SQL,
    "next_admission": ref.NEXT_ADMISSION_SQL,
    "readmission_flags_next": ref.READMISSION_FLAGS_NEXT_SQL,
    "readmission_flags_any": ref.READMISSION_FLAGS_ANY_SQL,
    "readmission_rule_gap": ref.READMISSION_RULE_GAP_SQL,
    "primary_diagnosis": ref.PRIMARY_DIAGNOSIS_SQL,
    "inpatient_stays": ref.INPATIENT_STAYS_SQL,
    "care_episodes": ref.CARE_EPISODES_SQL,
    "care_episode_readmissions": ref.CARE_EPISODE_READMISSIONS_SQL,
    "readmission_interval_distribution": ref.READMISSION_INTERVAL_DISTRIBUTION_SQL,
    "fact_encounter_outcomes": ref.FACT_ENCOUNTER_OUTCOMES_SQL,
    "star_view": ref.STAR_VIEW_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    con = duck(sf001)
    assert_same_rows(getattr(catalog, name)(spark, sf001), con, CASES[name])
