"""Selecting the usable version of keyed rows.

Raw tables repeat rows and sometimes hold one key with conflicting values. A key
is usable when it has exactly one distinct row; exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_version(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows whose key holds exactly one distinct row, one row per key.

    The rows of a key are all equal exactly if its smallest row equals its largest.
    So one shuffle and one sort on the key are enough; a task keeps no set of rows,
    and a join on the key needs no further sort.
    """
    row = F.struct(*df.columns)
    bounds = df.repartition(*keys).groupBy(*keys).agg(F.min(row).alias("_row"), F.max(row).alias("_last"))
    same = bounds.where(F.col("_row").eqNullSafe(F.col("_last")))
    return same.select(*[c if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


def usable_keys(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    return single_version(df, keys).select(*keys)
