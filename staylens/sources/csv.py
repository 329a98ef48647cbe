"""CSV sources bound by header name and typed by a table contract.

Each file is bound by its own header, so files of one folder may order their
columns differently and carry extra ones; a file without a needed column fails
the read. Every field is read as a string and empty fields stay empty strings.
``apply_contract`` then converts each column and reports every value that does
not convert, and every line with too few or too many fields, instead of failing
on the first one. A record is one line: quoted fields hold no line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import write_stage
from staylens.sources.contracts import TableContract
from staylens.sources.records import csv_records, file_pieces

FIELD_COUNT = "(number of fields)"
_INTEGER = r"^-?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


class MissingColumnsError(ValueError):
    pass


def read_csv(spark: SparkSession, path: str, contract: TableContract) -> DataFrame:
    """Read UTF-8 CSV (a byte-order mark is dropped) as strings, bound by header name.

    A file's header is its first record that names all columns of the contract; where it is
    repeated further down it is no record. ``_field_count_ok`` tells records that have as many
    fields as their header; the fields of other records are NULL.
    """
    records = csv_records(file_pieces(spark, path)).where(F.col("fields") != F.array(F.lit("")))
    is_header = F.size(F.array_except(F.array(*map(F.lit, contract.column_names)), "fields")) == 0
    headers = write_stage(
        records.groupBy("source").agg(F.min_by(F.when(is_header, F.col("fields")), F.when(is_header, F.col("place"))).alias("header")),
        "csv-headers",
    )
    without = headers.where("header IS NULL").first()
    if without:
        raise MissingColumnsError(f"{without['source']} lacks some of the columns {contract.column_names}")
    records = records.join(headers, "source").where("fields <> header")
    complete = F.size("fields") == F.size("header")
    position = {c: F.array_position("header", c).cast("int") for c in contract.column_names}
    return records.select(
        *[F.when(complete, F.try_element_at("fields", at)).alias(c) for c, at in position.items()],
        complete.alias("_field_count_ok"),
    )


def _convert(raw: Column, type_name: str) -> Column:
    if type_name in ("int", "bigint"):
        return F.when(raw.rlike(_INTEGER), raw.try_cast(type_name))
    if type_name == "date":
        return F.when(raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    if type_name == "boolean":
        # Any non-zero integer is true.
        return F.when(raw.rlike(_INTEGER), raw.try_cast("bigint") != 0)
    return F.coalesce(raw, F.lit(""))


def apply_contract(raw: DataFrame, contract: TableContract) -> DataFrame:
    """Typed columns plus ``_bad_columns``: the columns whose value did not convert.

    An empty value of a nullable non-string column becomes NULL; elsewhere an
    empty or unparsable value is a violation. A record with a wrong number of
    fields has one violation, ``FIELD_COUNT``.
    """
    typed, bad = [], []
    for name, type_name in contract.columns:
        value = F.col(name)
        converted = _convert(value, type_name)
        empty = value.isNull() | (value == "")
        allowed_empty = type_name == "string" or name in contract.nullable
        failed = F.when(empty, F.lit(not allowed_empty)).otherwise(converted.isNull())
        typed.append(F.when(empty & F.lit(type_name != "string"), F.lit(None)).otherwise(converted).cast(type_name).alias(name))
        bad.append(F.when(failed, F.lit(name)))
    bad_columns = F.when(F.col("_field_count_ok"), F.array_compact(F.array(*bad))).otherwise(F.array(F.lit(FIELD_COUNT)))
    return raw.select(*typed, bad_columns.alias("_bad_columns"))


def conversion_violations(typed: DataFrame, table: str) -> DataFrame:
    """Count of values that failed conversion, per column, and of records with a wrong number of fields."""
    return (
        typed.select(F.explode("_bad_columns").alias("column_name"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("violation_count"))
        .select(F.lit(table).alias("table_name"), F.lit("convert").alias("rule"), "column_name", "violation_count")
    )


def ensure_table(spark: SparkSession, name: str, contract: TableContract, location: str) -> None:
    """Create a Parquet table with the contract's columns and defaults if it does not exist."""
    columns = ", ".join(
        f"`{c}` {t}" + (f" DEFAULT {contract.defaults[c]}" if c in contract.defaults else "") for c, t in contract.columns
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")


def append(rows: DataFrame, name: str) -> None:
    """Add rows to a table made by ``ensure_table``; stored files are not touched.

    Columns are matched by name and those that ``rows`` lacks get their default.
    """
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    rows.sparkSession.sql(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {{rows}}", rows=rows)
