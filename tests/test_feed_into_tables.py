"""Tables kept current from the feed equal a full build, however the deliveries are spread over runs."""

import datetime as dt
import os
import tempfile
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from staylens.operators.star import StarBuilder
from staylens.plans import jobs
from staylens.plans.history import append_encounter_history
from staylens.sources.contracts import ENCOUNTER_COLUMNS
from staylens.sources.tables import Tables
from tests.conftest import data_path


@pytest.fixture(params=["sf0.001", "odd"])
def tables(spark, request):
    return Tables(spark, data_path(request.param))


def runs_of(feed):
    """The feed cut in three by arrival, the middle part delivered twice."""
    cuts = feed.select(F.percentile("arrived_at_s", F.array(F.lit(0.3), F.lit(0.7)))).first()[0]
    at = F.col("arrived_at_s")
    parts = [feed.where(at <= cuts[0]), feed.where((at > cuts[0]) & (at <= cuts[1])), feed.where(at > cuts[1])]
    return [p.drop("arrived_at_s") for p in (parts[0], parts[1], parts[1], parts[2])]


def with_seconds(feed):
    return feed.withColumn("arrived_at_s", F.col("arrived_at").cast("timestamp").cast("double"))


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def files_of(folder):
    return {os.path.join(root, f): os.path.getmtime(os.path.join(root, f)) for root, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_new_stays_find_their_stored_return(spark, tables):
    """The first run holds later stays only, the second the earlier ones."""
    sources = tables.sources()
    late = sources["encounters"].where("admit_date >= DATE '2024-01-01'")
    early = sources["encounters"].where("admit_date < DATE '2024-01-01'").join(late, "encounter_id", "left_anti")
    target = tempfile.mkdtemp(prefix="staylens-append-")
    jobs.build_star_insert_missing({**sources, "encounters": late}, target)
    fact = jobs.build_star_insert_missing({**sources, "encounters": early}, target)
    both = {**sources, "encounters": early.unionByName(late)}
    want = StarBuilder(both).fact_insert_missing().join(early, "encounter_id", "left_semi").select("encounter_id", "readmission_30d_flag")
    assert same(want, fact.join(early, "encounter_id", "left_semi"))
    assert not want.where("readmission_30d_flag = 1").isEmpty()


def test_stored_stays_are_left_out_before_lookups(spark, tables):
    star = StarBuilder(tables.sources())
    every = star.fact_insert_missing().persist()
    stored = every.where("crc32(encounter_id) % 3 > 0").persist()
    new = star.fact_insert_missing(stored)
    assert not stored.isEmpty() and same(new, every.join(stored, "encounter_id", "left_anti"))
