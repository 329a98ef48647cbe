"""The history of every stay: each state it was reported in, in an append-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.plans import refresh
from staylens.session import write_stage
from staylens.sources.contracts import ENCOUNTER_COLUMNS, TableContract
from staylens.sources.csv import append, ensure_table
from staylens.sources.feed import DELIVERY

_REPORTED = [c for c in ENCOUNTER_COLUMNS if c != "encounter_id"]
HISTORY = TableContract(
    "encounter_history",
    (
        ("encounter_id", "string"), ("version", "int"), ("file_name", "string"), ("arrived_at", "timestamp"), ("line_no", "int"),
        ("patient_id", "string"), ("facility_id", "bigint"), ("department_id", "bigint"), ("admit_date", "date"),
        ("discharge_date", "date"), ("admission_type", "string"), ("discharge_disposition", "string"),
    ),
    ("encounter_id", "version"),
    # The stays that the history starts from came in no delivery.
    defaults={"file_name": "'initial'"},
)
LEDGER = TableContract("applied_deliveries", (("file_name", "string"), ("arrived_at", "timestamp")), ("file_name",))


def _add(rows: DataFrame, table: str) -> None:
    """Append rows, which may be computed from the table itself; without any, no file is written."""
    rows = write_stage(rows, "new-rows")
    if not rows.isEmpty():
        append(rows, table)


def append_encounter_history(encounters: DataFrame, feed: DataFrame, table: str, location: str) -> DataFrame:
    """Add what ``feed`` reports to the catalogue table ``table`` and return the table.

    Version 1 of a stay is its row in ``encounters``, or else the first line that delivers it. Each
    line that differs from the state before it adds a version. Stored rows are never written again.

    The ledger ``<table>_deliveries`` lists the deliveries already taken in. It is written last: if a run
    stops before that, the next one reads the same lines again and skips those up to each stay's last
    stored version. The lines after it repeat that version, or they would have added one.
    """
    spark = encounters.sparkSession
    ledger = f"{table}_deliveries"
    ensure_table(spark, table, HISTORY, f"{location}/history")
    ensure_table(spark, ledger, LEDGER, f"{location}/deliveries")
    stored = spark.table(table)
    base = refresh.base_state(encounters).select(*ENCOUNTER_COLUMNS)
    # Written without a file name, so these rows take the table's default.
    _add(base.join(stored, "encounter_id", "left_anti").withColumn("version", F.lit(1)), table)

    lines = refresh.applicable_lines(feed).join(spark.table(ledger).select("file_name"), "file_name", "left_anti")
    lines = write_stage(lines, "new-lines")
    place = F.struct("arrived_at", "file_name", "line_no")
    touched = spark.table(table).join(lines, "encounter_id", "left_semi")
    last = touched.groupBy("encounter_id").agg(F.max_by(F.struct(*[c for c in HISTORY.column_names if c != "encounter_id"]), "version").alias("last"))
    last = last.select("encounter_id", "last.*")
    reached = last.select("encounter_id", F.when(F.col("arrived_at").isNotNull(), place).alias("_reached"))
    newer = lines.join(reached, "encounter_id", "left").where(F.col("_reached").isNull() | (place > F.col("_reached"))).drop("_reached")
    in_order = Window.partitionBy("encounter_id").orderBy(F.col("version").isNull(), "arrived_at", "file_name", "line_no")
    state = F.struct(*_REPORTED)
    compared = last.unionByName(newer, allowMissingColumns=True).withColumn("_before", F.lag(state).over(in_order))
    changed = compared.where(F.col("version").isNotNull() | ~state.eqNullSafe(F.col("_before")))
    start = F.coalesce(F.max("version").over(in_order), F.lit(1))
    numbered = changed.withColumn("number", (start + F.row_number().over(in_order) - 1).cast("int"))
    fresh = numbered.where("version IS NULL").withColumn("version", F.col("number")).select(*HISTORY.column_names)
    _add(fresh, table)
    _add(lines.select(*DELIVERY).distinct(), ledger)
    return spark.table(table)
