"""How the target model changes from one stored reply to the next.

The CREATE TABLE statements of a reply's DDL are its model. Replies are numbered in the order of
their requests, each is joined with the one before it, and both lists of columns are grouped by
table and column, so no task holds more than its share of the replies.

Rules: a table without a closed list of columns is left out, and so is a column without a type. Of a
table or column that is defined twice the first counts.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.corpus import strip_comments
from staylens.operators.keys import assign_keys

_PART = r"(?:\[[^\]]*\]|[^\s.(\[\]]+)"
_TABLE = re.compile(rf"\bcreate\s+table\s+(?:{_PART}?\s*\.\s*)*({_PART})\s*\(", re.IGNORECASE)
_NO_COLUMN = re.compile(r"(?:constraint|primary|foreign|unique|check|index)\b", re.IGNORECASE)
_COLUMN = re.compile(r"(\[[^\]]*\]|[^\s(\[]++)\s*((?:\[[^\]]*\]|[^\s(\[\]])+)\s*")
_MARK = re.compile(r"[(),]")
_DECORATION = re.compile(r"[\[\]\s]")


def _plain(name: str) -> str:
    return _DECORATION.sub("", name).lower()


def _list_items(text: str, start: int) -> tuple[list[str], int] | None:
    """Items of the list that opens before ``start``, and where it ends; None if it never closes."""
    items, depth, begin = [], 0, start
    for mark in _MARK.finditer(text, start):
        if mark[0] == "(":
            depth += 1
        elif mark[0] == ")" and depth:
            depth -= 1
        elif not depth:
            items.append(text[begin : mark.start()].strip())
            begin = mark.end()
            if mark[0] == ")":
                return items, begin
    return None


def defined_columns(ddl: str) -> list[tuple[str, str, str]]:
    """(table, column, type) of all columns that comment-free DDL defines."""
    tables: dict[str, dict[str, str]] = {}
    for found in _TABLE.finditer(ddl):
        name, listed = _plain(found[1]), _list_items(ddl, found.end())
        if name in tables or listed is None:
            continue
        columns = tables[name] = {}
        for item in listed[0]:
            column = None if _NO_COLUMN.match(item) else _COLUMN.match(item)
            if column:
                size = _list_items(item, column.end() + 1) if item.startswith("(", column.end()) else None
                columns.setdefault(_plain(column[1]), _plain(column[2] + (item[column.end() : size[1]] if size else "")))
    return [(table, *column) for table, columns in tables.items() for column in columns.items()]


def _models(ddl: pd.Series) -> pd.Series:
    return ddl.map(lambda text: [dict(zip(("table_name", "column_name", "type"), c)) for c in defined_columns(text)])


def target_model_changes(replies: DataFrame, extracted: DataFrame) -> DataFrame:
    """Columns that a reply's model adds, removes or retypes against the reply before it.

    ``replies`` has reply_id and requested_at, ``extracted`` the ddl and error of each reply.
    """
    model = F.pandas_udf(_models, "array<struct<table_name:string,column_name:string,type:string>>")
    models = extracted.where("error IS NULL").select("reply_id", model(strip_comments(F.col("ddl"))).alias("model"))
    models = models.join(replies.select("reply_id", "requested_at"), "reply_id")
    numbered = assign_keys(models, ["requested_at", "reply_id"], "position").drop("requested_at")
    before = numbered.select(
        (F.col("position") + 1).alias("position"), F.col("reply_id").alias("previous_reply_id"), F.col("model").alias("old")
    )

    def types(model: str, is_old: bool):
        absent = F.lit(None).cast("string")
        return F.transform(
            model,
            lambda c: F.struct(
                c["table_name"].alias("table_name"),
                c["column_name"].alias("column_name"),
                (c["type"] if is_old else absent).alias("old_type"),
                (absent if is_old else c["type"]).alias("new_type"),
            ),
        )

    both = numbered.join(before, "position").select(
        "reply_id", "previous_reply_id", F.inline(F.concat(types("old", True), types("model", False)))
    )
    compared = both.groupBy("reply_id", "previous_reply_id", "table_name", "column_name").agg(
        F.max("old_type").alias("old_type"), F.max("new_type").alias("new_type")
    )
    change = F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed").otherwise("retyped")
    return compared.where(~F.col("old_type").eqNullSafe(F.col("new_type"))).select(
        "reply_id", "previous_reply_id", "table_name", "column_name", change.alias("change"), "old_type", "new_type"
    )
