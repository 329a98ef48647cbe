"""Structured Streaming over the delivery feed.

Deliveries land as Parquet files of feed lines in a landing folder; a file
stream reads them in arrival order, one or more files per micro-batch. A
delivery may be spread over several files and micro-batches: each batch judges
the deliveries it touches as a whole, with their lines from earlier batches.
Each micro-batch is handled by ``foreachBatch`` with ordinary DataFrame code and
writes only what it derived from those deliveries, under a folder named by its
batch id:

    <target>/lines/batch_id=N        lines as they came
    <target>/judged/batch_id=N       data lines with their fields, or the reason they have none
    <target>/changes/batch_id=N      winning feed line per touched stay
    <target>/quality/batch_id=N      per-delivery quality figures, also the ledger of deliveries seen
    <target>/quarantine/batch_id=N   lines that cannot be loaded
    <target>/patients/batch_id=N     patients whose flags the batch may revise
    <target>/flags/batch_id=N        revised readmission flags of these patients
    <target>/compacted/upto=N        the whole state after batch N, every few batches

A retried batch overwrites its own folder, and the stream's checkpoint records
which batches are done, so a stop and restart neither loses nor doubles an
update. The current state is the last-writer-wins merge of the newest compacted
snapshot and all changes since; the base table is the first snapshot, and its
flags are the first flags, both numbered -1. A micro-batch regroups only the
stays of the patients it touches; the snapshot is scanned for them, never shuffled
while the touched ids are few enough to broadcast.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.episodes import with_readmission_any
from staylens.plans.refresh import OUTPUT_COLUMNS, STATE_COLUMNS, base_state, latest_per_stay
from staylens.sources.feed import DELIVERY, classify_lines, deliveries, delivery_summary

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

FLAG_COLUMNS = ["encounter_id", "patient_id", "discharge_date", "first_readmit_date", "readmission_30d_flag"]
_STATE = (
    "encounter_id string, patient_id string, facility_id bigint, department_id bigint, admit_date date, discharge_date date, "
    "admission_type string, discharge_disposition string, last_file string, last_arrived_at timestamp, last_line_no int"
)
# Stored columns of each part; a given schema saves a job per read that would look it up.
_SCHEMAS = {
    "lines": FEED_SCHEMA,
    "judged": "file_name string, arrived_at timestamp, line_no int, line string, has_bom boolean, header_ok boolean, reason string, "
    "encounter_id string, patient_id string, facility_id bigint, department_id bigint, admit_date date, discharge_date date, "
    "admission_type string, discharge_disposition string",
    "changes": _STATE,
    "compacted": _STATE,
    "quality": "file_name string, arrived_at timestamp, data_lines bigint, good_lines bigint, bad_lines bigint, "
    "header_ok boolean, has_bom boolean, redelivery boolean",
    "quarantine": "file_name string, arrived_at timestamp, line_no int, reason string, line string",
    "patients": "patient_id string",
    "flags": "encounter_id string, patient_id string, discharge_date date, first_readmit_date date, readmission_30d_flag int",
}
_BASE = -1


def _path(target: str, part: str) -> str:
    return f"{target.rstrip('/')}/{part}"


def _read_part(spark: SparkSession, target: str, part: str, before_batch: int | None = None) -> DataFrame | None:
    try:
        df = spark.read.schema(_SCHEMAS[part]).parquet(_path(target, part))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not df.inputFiles():
        return None
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    return df


def _write_batch(df: DataFrame, target: str, part: str, batch_id: int) -> DataFrame:
    """Write one batch's share of a part and read it back, so later joins know its size."""
    mark = "upto" if part == "compacted" else "batch_id"
    folder = f"{_path(target, part)}/{mark}={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(_SCHEMAS[part]).parquet(folder)


def _snapshot_and_changes(spark: SparkSession, target: str, before_batch: int | None) -> tuple[DataFrame, DataFrame | None]:
    """The newest compacted state before ``before_batch`` and the changes after it."""
    compacted = _read_part(spark, target, "compacted")
    marks = {int(m) for f in compacted.inputFiles() for m in re.findall(r"/upto=(-?\d+)/", f)}
    upto = max(m for m in marks if before_batch is None or m < before_batch)
    changes = _read_part(spark, target, "changes", before_batch)
    if changes is not None:
        changes = changes.where(F.col("batch_id") > upto).select(*STATE_COLUMNS)
    return compacted.where(F.col("upto") == upto).select(*STATE_COLUMNS), changes


def _last_written(rows: DataFrame) -> DataFrame:
    """Per stay the row with the largest order key."""
    order = F.struct("last_arrived_at", "last_file", "last_line_no")
    return rows.groupBy("encounter_id").agg(F.max_by(F.struct(*rows.columns), order).alias("_r")).select("_r.*")


def current_state(spark: SparkSession, target: str, before_batch: int | None = None) -> DataFrame:
    """Latest compacted state merged with the later changes, largest order key winning.

    Only stays with later changes are regrouped; all others pass through.
    """
    snapshot, changes = _snapshot_and_changes(spark, target, before_batch)
    if changes is None:
        return snapshot
    ids = changes.select("encounter_id")
    changed = changes.unionByName(snapshot.join(ids, "encounter_id", "left_semi"))
    return snapshot.join(ids, "encounter_id", "left_anti").unionByName(_last_written(changed))


def flags_for(state: DataFrame) -> DataFrame:
    dated = state.where(F.col("admit_date").isNotNull())
    return with_readmission_any(dated).select(*FLAG_COLUMNS)


class FeedStream:
    """Keeps encounters, delivery quality and readmission flags current from a feed stream."""

    def __init__(self, spark: SparkSession, encounters: DataFrame, target: str, compact_every: int = 10):
        self.spark = spark
        self.encounters = encounters
        self.target = target
        self.compact_every = compact_every

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, target = self.spark, self.target
        if _read_part(spark, target, "flags") is None:
            # The state and the flags of the base table, before any delivery.
            base = _write_batch(base_state(self.encounters), target, "compacted", _BASE)
            _write_batch(flags_for(base), target, "flags", _BASE)
        _write_batch(batch.select(*FEED_SCHEMA.names), target, "lines", batch_id)
        lines = self._whole_deliveries(batch_id)
        # Stored once: what follows starts from small files and not from the parsing.
        classified = _write_batch(classify_lines(lines), target, "judged", batch_id)
        here = lines.select(*DELIVERY).distinct()
        seen = _read_part(spark, target, "quality", batch_id)
        arrivals = here if seen is None else here.unionByName(seen.select(*DELIVERY))
        first = arrivals.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
        # Redelivery: an earlier arrival of the same file name, here or before.
        summary = (
            delivery_summary(classified, deliveries(lines))
            .join(first.withColumnRenamed("arrived_at", "_first"), "file_name")
            .withColumn("redelivery", F.col("arrived_at") > F.col("_first"))
            .drop("_first")
        )
        good = classified.where(F.col("reason").isNull()).join(first, DELIVERY, "left_semi")
        bad = classified.where(F.col("reason").isNotNull()).select(*DELIVERY, "line_no", "reason", "line")
        # Small jobs leave most of the cluster idle, so those that don't need each other run side by side.
        with ThreadPoolExecutor() as pool:
            side = [
                pool.submit(inheritable_thread_target(spark)(_write_batch), df, target, part, batch_id)
                for df, part in ((summary, "quality"), (bad, "quarantine"))
            ]
            self._revise_flags(_write_batch(latest_per_stay(good), target, "changes", batch_id), batch_id)
        for write in side:
            write.result()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            # Bound the cost of reading the state: fold everything so far into one snapshot.
            _write_batch(current_state(spark, target, batch_id + 1), target, "compacted", batch_id)

    def _revise_flags(self, changes: DataFrame, batch_id: int) -> None:
        """Write the flags of the patients that the changed stays belong to or belonged to."""
        # A snapshot of this very batch exists when the batch is retried; it is not read.
        snapshot, recent = _snapshot_and_changes(self.spark, self.target, batch_id)
        ids = changes.select("encounter_id")
        touched = changes.select("patient_id").unionByName(snapshot.join(ids, "encounter_id", "left_semi").select("patient_id"))
        rows = changes
        if recent is not None:
            touched = touched.unionByName(recent.join(ids, "encounter_id", "left_semi").select("patient_id"))
            rows = rows.unionByName(recent)
        touched = _write_batch(touched.distinct(), self.target, "patients", batch_id)
        # A stay may have moved to or from a touched patient since the snapshot: the last row decides.
        rows = rows.unionByName(snapshot.join(touched, "patient_id", "left_semi").select(*STATE_COLUMNS))
        needed = rows.select("encounter_id", "patient_id", "admit_date", "discharge_date", "last_file", "last_arrived_at", "last_line_no")
        state = _last_written(needed).join(touched, "patient_id", "left_semi")
        _write_batch(flags_for(state), self.target, "flags", batch_id)

    def _whole_deliveries(self, batch_id: int) -> DataFrame:
        """The stored lines of the batch with the earlier lines of its deliveries.

        Batches follow arrival, so the time filter skips nearly all stored files.
        """
        stored = _read_part(self.spark, self.target, "lines", batch_id + 1)
        batch = stored.where(F.col("batch_id") == batch_id).select(*FEED_SCHEMA.names)
        oldest = batch.agg(F.min("arrived_at")).first()[0]
        if batch_id == 0 or oldest is None:
            return batch
        earlier = stored.where((F.col("batch_id") < batch_id) & (F.col("arrived_at") >= F.lit(oldest))).select(*FEED_SCHEMA.names)
        return batch.unionByName(earlier.join(batch.select(*DELIVERY).distinct(), DELIVERY, "left_semi"))

    def start(self, landing_dir: str, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True):
        """Process the landed files; by default all new ones together."""
        reader = self.spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        stream = reader.parquet(landing_dir)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    # Results -----------------------------------------------------------------
    def state(self) -> DataFrame:
        return current_state(self.spark, self.target).select(*OUTPUT_COLUMNS)

    def quality(self) -> DataFrame:
        """The latest figures of each delivery."""
        figures = _read_part(self.spark, self.target, "quality")
        row = F.struct(*[c for c in figures.columns if c != "batch_id"])
        return figures.groupBy(*DELIVERY).agg(F.max_by(row, "batch_id").alias("_r")).select("_r.*")

    def quarantine(self) -> DataFrame:
        """Lines that cannot be loaded, as last judged."""
        judged = _read_part(self.spark, self.target, "quality").groupBy(*DELIVERY).agg(F.max("batch_id").alias("batch_id"))
        lines = _read_part(self.spark, self.target, "quarantine")
        return lines.join(judged, [*DELIVERY, "batch_id"], "left_semi").drop("batch_id")

    def flags(self) -> DataFrame:
        """Latest revision of each stay's flag.

        Lines without an admission date are never loaded, so a stay with a flag keeps having one.
        """
        flags = _read_part(self.spark, self.target, "flags")
        base = flags.where(F.col("batch_id") == _BASE).select(*FLAG_COLUMNS)
        revised = flags.where(F.col("batch_id") > _BASE)
        latest = revised.groupBy("encounter_id").agg(F.max_by(F.struct(*FLAG_COLUMNS), "batch_id").alias("_r")).select("_r.*")
        return base.join(revised.select("encounter_id"), "encounter_id", "left_anti").unionByName(latest)
