"""Stable surrogate keys.

A global ``row_number`` runs in a single task, and ``monotonically_increasing_id``
alone depends on how rows happen to be partitioned. Instead the members are
range-partitioned on the order columns and written with a reliable checkpoint,
so the sampled range boundaries and the partition of every row are fixed for
good. Each stored partition is one range: rows are sorted inside it, take their
position there, and every range is shifted by the number of rows in the ranges
before it. The only thing gathered is one count per range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import reliable_checkpoint

# monotonically_increasing_id() puts the partition index above this bit.
_PARTITION_SHIFT = 33


def _sort_cols(order: list) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_keys(
    df: DataFrame,
    order: list,
    key_name: str,
    start_after: int = 0,
    num_ranges: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... (plus ``start_after``) in ``order``.

    ``order`` holds column names (ascending, NULL first) or sort expressions and
    must identify rows uniquely. The numbering has no gaps and does not depend
    on how ``df`` was partitioned.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _sort_cols(order)
    ranged = reliable_checkpoint(df.repartitionByRange(n, *sort_cols).withColumn("_range", F.spark_partition_id()))
    sizes = (
        ranged.withColumn("_pid", F.spark_partition_id())
        .groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_size"), F.count_if(F.col("_pid") != F.col("_range")).alias("_moved"))
        .collect()
    )
    if any(r["_moved"] for r in sizes):
        raise RuntimeError("stored partitions no longer match their key ranges")
    size_of = {r["_range"]: r["_size"] for r in sizes}
    width = max(size_of, default=-1) + 1
    offsets = [0, *accumulate(size_of.get(i, 0) for i in range(width))][:width] or [0]
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_SHIFT)
    offset = F.element_at(F.array(*[F.lit(int(o)) for o in offsets]), F.col("_range") + 1)
    numbered = ranged.sortWithinPartitions(*sort_cols).withColumn(
        key_name, (F.lit(int(start_after)) + offset + position + 1).cast("long")
    )
    return numbered.drop("_range")
