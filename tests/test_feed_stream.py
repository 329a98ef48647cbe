"""The feed stream with deliveries that arrive in several parts."""

import datetime as dt
import tempfile
import threading

from pyspark.sql import functions as F

from staylens import catalog
from staylens.sources.contracts import CONTRACTS
from staylens.sources.tables import Tables
from staylens.streaming import feed_stream
from staylens.streaming.feed_stream import FeedStream, flags_for
from tests.conftest import data_path, rows_of_spark


def test_a_delivery_may_arrive_in_parts(spark):
    """Every second line of each delivery lands first, the headers and the other lines later."""
    source, work = data_path("odd"), tempfile.mkdtemp(prefix="staylens-stream-")
    tables = Tables(spark, source)
    feed = tables["encounter_feed"].withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))
    job = FeedStream(spark, tables["encounters"], f"{work}/state")
    for part in (0, 1):
        feed.where(F.col("line_no") % 2 == part).write.parquet(f"{work}/landing/{part}")
        job.start(f"{work}/landing", f"{work}/checkpoint").awaitTermination()
    for got, want in (
        (job.state(), catalog.refresh_encounters_from_feed(spark, source)),
        (job.quality(), catalog.feed_delivery_summary(spark, source)),
        (job.quarantine(), catalog.quarantine_feed_lines(spark, source)),
    ):
        assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_the_base_table_is_read_for_the_first_batch_only(spark):
    """Later batches and the results start from the stored snapshot, so their cost follows the feed."""
    source, work = data_path("odd"), tempfile.mkdtemp(prefix="staylens-stream-")
    tables = Tables(spark, source)
    feed = tables["encounter_feed"].withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))
    last = feed.agg(F.max("arrived_at")).first()[0]
    batches = (tables["encounters"], F.col("arrived_at") < last), (tables["encounters"].where("false"), F.col("arrived_at") == last)
    for part, (encounters, landed) in enumerate(batches):
        feed.where(landed).write.parquet(f"{work}/landing/{part}")
        job = FeedStream(spark, encounters, f"{work}/state")
        job.start(f"{work}/landing", f"{work}/checkpoint").awaitTermination()
    state = catalog.refresh_encounters_from_feed(spark, source)
    for got, want in ((job.state(), state), (job.flags(), flags_for(state))):
        assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


# Made up for the test: a stay before the feed, and a delivery with its return and a line without a valid date.
_STAYS = [("E1", "P1", 1, 1, dt.date(2025, 1, 1), dt.date(2025, 1, 3), "Emergency", "Home")]
_LINES = [
    "encounter_id,patient_id,facility_id,department_id,admit_date,discharge_date,admission_type,discharge_disposition",
    "E2,P1,1,1,2025-01-20,,Emergency,",
    "E3,P1,1,1,soon,,Emergency,",
]


def _small_stream(spark):
    stays = spark.createDataFrame(_STAYS, ", ".join(f"{c} {t}" for c, t in CONTRACTS["encounters"].columns))
    lines = [("a.csv", dt.datetime(2025, 2, 1), n, line) for n, line in enumerate(_LINES, 1)]
    job = FeedStream(spark, stays, tempfile.mkdtemp(prefix="staylens-stream-"))
    return job, spark.createDataFrame(lines, feed_stream.FEED_SCHEMA)


def test_delivery_figures_do_not_hold_up_the_state(spark, monkeypatch):
    """The changed stays are written while the figures of the deliveries are still being worked out."""
    write, begun, overlapped = feed_stream._write_batch, threading.Event(), []

    def watched(df, target, part, batch_id):
        if part == "quality":
            begun.set()
        if part == "changes":
            overlapped.append(begun.wait(timeout=30))
        return write(df, target, part, batch_id)

    monkeypatch.setattr(feed_stream, "_write_batch", watched)
    job, feed = _small_stream(spark)
    job.process_batch(feed, 0)
    assert overlapped == [True]
    assert [(r["data_lines"], r["good_lines"], r["bad_lines"]) for r in job.quality().collect()] == [(2, 1, 1)]


def test_flags_are_revised_from_the_columns_they_need(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(feed_stream, "flags_for", lambda state: seen.append(state.columns) or flags_for(state))
    job, feed = _small_stream(spark)
    job.process_batch(feed, 0)
    assert "discharge_disposition" not in seen[-1]
    assert {r["encounter_id"]: r["readmission_30d_flag"] for r in job.flags().collect()} == {"E1": 1, "E2": 0}
