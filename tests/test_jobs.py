"""Publishing jobs: refusal, all-or-nothing commits and rerun behaviour."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from staylens.plans import jobs
from staylens.sources.tables import Tables


def _fresh():
    return tempfile.mkdtemp(prefix="staylens-job-")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_rerun_changes_nothing(spark, sf0001):
    tables = Tables(spark, sf0001)
    target = _fresh()
    first = jobs.refresh_encounters_from_feed(tables["encounters"], tables["encounter_feed"], target)
    second = jobs.refresh_encounters_from_feed(tables["encounters"], tables["encounter_feed"], target)
    assert _same(first, second)
    # A later run that only brings a known file again, with other lines, changes nothing either.
    again = tables["encounter_feed"].withColumns(
        {"arrived_at": F.expr("arrived_at + interval 900 days"), "line": F.replace("line", F.lit("2025-"), F.lit("2024-"))}
    )
    assert _same(first, jobs.refresh_encounters_from_feed(tables["encounters"], again, target))


def _second_delivery(sources):
    """Made-up later delivery: a facility with a lower id, and a return of an earlier patient."""
    spark = sources["encounters"].sparkSession
    stay = (
        sources["encounters"].where("discharge_date BETWEEN '2023-01-01' AND '2024-01-01' AND admit_date < discharge_date")
        .join(sources["patients"].groupBy("patient_id").count().where("count = 1"), "patient_id", "left_semi")
        .join(sources["diagnoses"].where("is_primary").groupBy("encounter_id").count().where("count = 1"), "encounter_id", "left_semi")
        .join(sources["encounters"].groupBy("encounter_id").count().where("count = 1"), "encounter_id", "left_semi")
        .join(sources["departments"], ["facility_id", "department_id"], "left_semi")
        .orderBy("encounter_id").first()
    )
    first = sources["encounters"].where(F.col("patient_id") != stay.patient_id).unionByName(
        sources["encounters"].where(F.col("encounter_id") == stay.encounter_id)
    )
    returned = sources["encounters"].where(F.col("encounter_id") == stay.encounter_id).withColumns(
        {
            "encounter_id": F.lit("E999999999999"),
            "admit_date": F.date_add("discharge_date", 3),
            "discharge_date": F.date_add("discharge_date", 5),
        }
    )
    diagnoses = sources["diagnoses"].where(F.col("encounter_id") == stay.encounter_id)
    facility = spark.createDataFrame([(-5, "Early Made-up Hospital", "North")], sources["facilities"].schema)
    later = {
        **sources,
        "encounters": returned,
        "diagnoses": diagnoses.withColumn("encounter_id", F.lit("E999999999999")),
        "facilities": sources["facilities"].unionByName(facility),
    }
    return stay.encounter_id, {**sources, "encounters": first}, later
