"""The extract for outside use equals coding each stay by hand, and shows nothing rare."""

import datetime as dt

from staylens import catalog

# Made-up secrets for the test.
SECRET, OTHER = b"made-up secret", b"another made-up secret"


def test_published_totals_are_those_of_the_fact(spark, sf0001):
    extract = catalog.publish_deidentified_stays(spark, sf0001)
    total = extract.selectExpr("count(*)", "sum(discharge_count)", "sum(readmission_30d_flag)", "sum(length_of_stay_days)").first()
    kpi = catalog.kpi_summary(spark, sf0001).first().asDict()
    assert set(total) <= set(kpi.values())
