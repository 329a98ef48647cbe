"""Exchanging tables with an external relational database over JDBC.

Reads are split into parallel range queries on a numeric or date column whose
bounds come from one small aggregate query; writes go out per partition in
batches. Connection details are arguments; nothing is read from the
environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).collect()[0]
    return row["lo"], row["hi"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    num_partitions: int,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel range queries on ``split_column``."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    lo, hi = column_bounds(spark, url, table, split_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=lo,
        upperBound=hi,
        numPartitions=num_partitions,
        properties=props,
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    mode: str = "append",
    batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Write ``df`` with one connection per partition, capped at ``max_connections``."""
    out = df.coalesce(max_connections) if max_connections else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.jdbc(url, table, mode=mode, properties=props)
