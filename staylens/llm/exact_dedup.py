"""Exact duplicate texts by distributed radix partitioning.

Documents are split by their successive bytes, most significant first. Each pass takes the
next block of bytes and splits every group by it; blocks grow, so the number of passes
follows the logarithm of the longest text. A document leaves as soon as its group has no
other member, or when the group's texts have ended. What remains together has been compared
byte by byte, so equality rests on the texts and on no digest.

Rules: texts are equal when they are identical after lower-casing A-Z; NULL counts as the
empty text. Of equal texts the row with the largest id stays. Rows that repeat an id together
with its text share one decision; when duplicates are dropped, one such row is returned. A NULL
id never wins over another id.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import write_stage

RESULT = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _normalise(batches):
    """Lower-case A-Z and add the digest that identifies the text in reports."""
    for batch in batches:
        texts = [(t or b"").lower() for t in batch.column("text").to_pylist()]
        digests = [hashlib.sha256(t).hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(texts, pa.binary())],
            names=["doc_id", "text_sha256", "rest"],
        )


def _split(live: DataFrame, width: int) -> DataFrame:
    """One pass: split every bucket by the next ``width`` bytes.

    Only groups with several members are stored, counted before the shuffle, so a group
    that holds a large share of all rows costs one row per task here, and the join back can
    be split or broadcast by its real size.
    """
    heads = live.withColumn("head", F.substring("rest", 1, width))
    groups = write_stage(
        heads.groupBy("bucket", "head")
        .agg(F.count(F.lit(1)).alias("members"), F.max("doc_id").alias("last_id"))
        .where("members > 1")
        .withColumn("next_bucket", F.monotonically_increasing_id()),
        "radix-groups",
    )
    met = heads.join(groups, ["bucket", "head"], "left")
    open_group = F.col("members").isNotNull() & (F.octet_length("head") == width)
    return write_stage(
        met.select(
            "doc_id",
            "text_sha256",
            F.coalesce("last_id", "doc_id").alias("keep_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            F.when(open_group, F.col("next_bucket")).alias("bucket"),
            F.when(open_group, F.substring("rest", width + 1, 2**31 - 1)).alias("rest"),
        ),
        "radix-pass",
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", first_block: int = 256, growth: int = 16
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    live = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
        .mapInArrow(_normalise, "doc_id long, text_sha256 string, rest binary")
        .withColumn("bucket", F.lit(0).cast("long"))
    )
    done, width = [], first_block
    while True:
        passed = _split(live, width)
        done.append(passed.where("bucket IS NULL"))
        live = passed.where("bucket IS NOT NULL").select("doc_id", "text_sha256", "rest", "bucket")
        if live.isEmpty():
            break
        width *= growth
    return (
        reduce(DataFrame.unionByName, done)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select(*RESULT)
    )


def _plain_case(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", first_block: int = 256
) -> DataFrame:
    """One row of ``docs`` for each set of equal texts, with all columns.

    A first pass splits whole rows by the beginning of their text. Most are alone with it and stay
    without being moved again; only the others go through all passes. These are found again by id
    and text, so a row that only shares its id with a dropped one stays.
    """
    head = _plain_case(F.substring(text_col, 1, first_block))
    shared = write_stage(
        docs.groupBy(head.alias("_head")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows"), "shared-beginnings"
    )
    split = write_stage(docs.join(shared, head == F.col("_head"), "left").withColumn("_head", F.col("_head").isNotNull()), "split-rows")
    alone, together = (split.where(F.col("_head") == met).drop("_head") for met in (False, True))
    decided = exact_duplicates(together, id_col, text_col).groupBy("doc_id", "text_sha256", "kept").count()
    several = write_stage(
        decided.where("NOT kept OR count > 1").select(
            F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"), F.col("kept").alias("_kept")
        ),
        "repeated-texts",
    )
    digest = F.sha2(_plain_case(together[text_col]).cast("binary"), 256)
    same = together[id_col].cast("long").eqNullSafe(several["_id"]) & (digest == several["_digest"])
    once = together.join(several, same, "left_anti")
    repeated = together.join(several.where("_kept"), same, "left_semi").withColumn("_digest", digest)
    return alone.unionByName(once).unionByName(repeated.dropDuplicates([id_col, "_digest"]).drop("_digest"))
