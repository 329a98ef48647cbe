"""CSV exports of the coding system: complete new diagnoses of stays, as raw text in pieces.

An export is taken as a whole or not at all, because its rows replace everything that is known about
the stays in it: half of a stay's coding would be worse than the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import write_stage
from staylens.sources.contracts import CONTRACTS
from staylens.sources.records import FIRST_RECORD, csv_records

COLUMNS = CONTRACTS["diagnoses"].column_names
_INTEGER = r"^[+-]?[0-9]+$"


def _integer(name: str):
    return F.when(F.col(name).rlike(_INTEGER), F.col(name).try_cast("int"))


def classify_records(exports: DataFrame) -> DataFrame:
    """Every record with its typed columns and the reason, if any, for which its export is rejected.

    ``missing_column`` also stands for the header itself, so an export without records is judged too.
    ``exports`` has export_id, piece_no and content; repeated pieces count once.
    """
    pieces = exports.dropDuplicates(["export_id", "piece_no"]).select(
        F.col("export_id").cast("long").alias("source"), F.col("piece_no").alias("piece"), "content"
    )
    records = write_stage(csv_records(pieces), "export-records")
    is_first = F.col("place.piece") == FIRST_RECORD
    headers = records.where(is_first).select("source", F.col("fields").alias("header"))
    named = records.join(headers, "source")
    values = {c: F.try_element_at("fields", F.array_position("header", c).cast("int")) for c in COLUMNS}
    complete = F.size(F.array_except(F.array(*map(F.lit, COLUMNS)), "header")) == 0
    # Fields are looked up only where the header has them all.
    bound = named.select(
        F.col("source").alias("export_id"), is_first.alias("is_header"), complete.alias("complete"),
        (F.size("fields") < F.size("header")).alias("short"), *[F.when(complete, v).alias(c) for c, v in values.items()],
    )
    typed = bound.withColumns({"_sequence": _integer("diagnosis_sequence"), "_primary": _integer("is_primary")})
    reason = (
        F.when(~F.col("complete"), "missing_column")
        .when(F.col("is_header"), None)
        .when(F.col("short"), "field_count")
        .when(F.col("_sequence").isNull() | F.col("_primary").isNull(), "bad_integer")
    )
    return typed.select(
        "export_id", "is_header", reason.alias("reason"), "encounter_id", F.col("_sequence").alias("diagnosis_sequence"),
        "icd10_code", "diagnosis_description", (F.col("_primary") != 0).alias("is_primary"),
    )


def judge_exports(classified: DataFrame) -> DataFrame:
    """(export_id, reason, records): one row per export; ``reason`` is NULL when it is accepted."""
    return classified.groupBy("export_id").agg(F.min("reason").alias("reason"), F.count_if(~F.col("is_header")).alias("records"))


def accepted_rows(classified: DataFrame, judged: DataFrame) -> DataFrame:
    """The typed diagnoses of accepted exports, one row per record."""
    accepted = judged.where("reason IS NULL").select("export_id")
    return classified.where(~F.col("is_header")).join(accepted, "export_id", "left_semi").select("export_id", *COLUMNS)


def parse_diagnosis_exports(exports: DataFrame) -> DataFrame:
    classified = write_stage(classify_records(exports), "export-rows")
    return accepted_rows(classified, judge_exports(classified))
