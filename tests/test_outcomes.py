"""Capacity and outcome studies equal their plain statements."""

import datetime as dt
import re

import pytest

from staylens import catalog
from staylens.operators import outcome_sql as ref
from staylens.operators.episodes import distinct_stays
from staylens.plans import plain_sql as report_sql
from staylens.sources.tables import read_table
from tests.conftest import assert_same_rows, data_path, duck

CASES = {
    "bed_occupancy_monthly": ref.BED_OCCUPANCY_MONTHLY_SQL,
    "long_stay_outliers": ref.LONG_STAY_OUTLIERS_SQL,
    "comorbidity_readmission_rates": ref.COMORBIDITY_READMISSION_RATES_SQL,
    "case_mix_adjusted_readmission": ref.CASE_MIX_ADJUSTED_READMISSION_SQL,
    "department_diagnosis_readmission": report_sql.DEPARTMENT_DIAGNOSIS_READMISSION_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    folder = data_path(scale)
    assert_same_rows(getattr(catalog, name)(spark, folder), duck(folder), CASES[name])


def hidden(stays, cluster_of, days=30):
    """Look at every later admission of the same person."""
    for stay in stays:
        cluster, end = cluster_of.get(stay.patient_id), stay.discharge_date
        if not cluster or not end:
            continue
        back = [s for s in stays if cluster_of.get(s.patient_id) == cluster and s.admit_date and end < s.admit_date <= end + dt.timedelta(days)]
        if back and all(s.patient_id != stay.patient_id for s in back):
            first = min(back, key=lambda s: (s.admit_date, s.encounter_id))
            yield stay.encounter_id, stay.patient_id, cluster, end, first.encounter_id, first.patient_id, first.admit_date


def test_hidden_readmissions_equal_a_plain_search(spark, sf001):
    cluster_of = {r.patient_id: r.cluster_id for r in catalog.patient_identity_clusters(spark, sf001).collect()}
    stays = distinct_stays(read_table(spark, sf001, "encounters"))
    linked = [s for s in stays.collect() if s.patient_id in cluster_of]
    want = sorted(hidden(linked, cluster_of))
    assert want and sorted(map(tuple, catalog.readmissions_hidden_by_duplicates(spark, sf001).collect())) == want
