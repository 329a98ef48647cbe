"""Reading stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.contracts import CONTRACTS, SOURCE_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one stored table. Column pruning and filters reach the Parquet scan."""
    df = spark.read.parquet(table_path(source_dir, name))
    contract = CONTRACTS.get(name)
    if contract is None:
        return df
    # Bind by name and pin the declared types, so later joins and unions line up.
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in contract.columns])


def read_sources(spark: SparkSession, source_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}


class Tables:
    """Lazy name-to-DataFrame lookup over one folder of tables."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def sources(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in SOURCE_TABLES}
