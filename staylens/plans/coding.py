"""Loading coding exports into the diagnoses table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import write_stage
from staylens.sources.exports import COLUMNS, accepted_rows, classify_records, judge_exports
from staylens.sources.sinks import current_run, publish, read_published


def load_diagnosis_exports(diagnoses: DataFrame, exports: DataFrame, target: str) -> DataFrame:
    """Replace the diagnoses of every stay that an accepted export names, and publish the new table.

    A stay's rows all come from the accepted export with the largest id that names it, or else from
    ``diagnoses``. The target keeps, besides the table, which export each stay's rows come from and a
    ledger of judged exports with the reason of each rejection and the rows loaded. A rerun takes in only exports
    that the ledger lacks. As the largest id wins, it doesn't matter how exports are spread over
    runs, nor in what order they come. A failed run leaves the published table as it was.
    """
    spark = diagnoses.sparkSession
    table = diagnoses.select(*COLUMNS).distinct()
    coded = spark.createDataFrame([], "encounter_id string, export_id long")
    ledger = spark.createDataFrame([], "export_id long, reason string, records long, loaded_rows long")
    if current_run(spark, target) is not None:
        table, coded, ledger = (read_published(spark, target, t) for t in ("diagnoses", "coded_stays", "applied_exports"))
        exports = exports.join(ledger.select("export_id"), "export_id", "left_anti")
    classified = write_stage(classify_records(exports), "export-rows")
    judged = write_stage(judge_exports(classified), "judged-exports")
    rows = accepted_rows(classified, judged)
    newest = rows.groupBy("encounter_id").agg(F.max("export_id").alias("export_id"))
    # Stays whose rows already come from a later export keep them.
    winners = write_stage(
        newest.join(coded.withColumnRenamed("export_id", "stored"), "encounter_id", "left")
        .where("stored IS NULL OR export_id > stored")
        .select("encounter_id", "export_id"),
        "coded-stays",
    )
    loaded = rows.join(winners, ["encounter_id", "export_id"], "left_semi").distinct()
    counts = loaded.groupBy("export_id").agg(F.count("*").alias("loaded_rows"))
    publish(
        {
            "diagnoses": table.join(winners, "encounter_id", "left_anti").select(*COLUMNS).unionByName(loaded.select(*COLUMNS)),
            "coded_stays": coded.join(winners, "encounter_id", "left_anti").unionByName(winners),
            "applied_exports": ledger.unionByName(
                judged.join(counts, "export_id", "left").withColumn("loaded_rows", F.coalesce("loaded_rows", F.lit(0)).cast("long"))
            ),
        },
        target,
        reset=True,
    )
    return read_published(spark, target, "diagnoses").select(*COLUMNS)
