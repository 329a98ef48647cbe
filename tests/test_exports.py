"""Coding exports: typed rows, rejected exports and the diagnoses table after loading."""

import csv
import io
import re
import tempfile

import duckdb
import pytest

from staylens import catalog
from staylens.plans.coding import load_diagnosis_exports
from staylens.sources.exports import COLUMNS, parse_diagnosis_exports
from tests.conftest import data_path

HEAD = ",".join(COLUMNS)
SCHEMA = "export_id long, piece_no int, content string"


def parsed(pieces):
    """{export_id: rows or None}, reading every export as one text with the standard reader."""
    texts = {}
    for export, _, content in sorted(set(pieces)):
        texts[export] = texts.get(export, "") + content
    result = {}
    for export, text in texts.items():
        head, *records = [r for r in csv.reader(io.StringIO(text.removeprefix("﻿"), newline=""))] or [[]]
        records = [r for r in records if r]
        result[export] = None
        if all(c in head for c in COLUMNS) and all(len(r) >= len(head) for r in records):
            rows = [tuple(r[head.index(c)] for c in COLUMNS) for r in records]
            if all(re.fullmatch("[+-]?[0-9]+", r[k]) and -(2**31) <= int(r[k]) < 2**31 for r in rows for k in (1, 4)):
                result[export] = [(e, int(n), c, d, int(p) != 0) for e, n, c, d, p in rows]
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_equal_reading_each_export_whole(spark, scale):
    folder = data_path(scale)
    read = lambda name, columns: duckdb.sql(f"SELECT {columns} FROM '{folder}/{name}.parquet'").fetchall()
    exports = parsed(read("diagnosis_exports", "export_id, piece_no, content"))
    rows = [(k, *r) for k, found in exports.items() for r in found or []]
    got = catalog.parse_diagnosis_exports(spark, folder).collect()
    assert len(rows) > 100 and sorted(map(tuple, got), key=str) == sorted(rows, key=str)

    stays = {}
    for row in read("diagnoses", ", ".join(COLUMNS)):
        stays.setdefault(row[0], set()).add(row)
    for export in sorted(k for k, found in exports.items() if found):
        coded = {}
        for row in exports[export]:
            coded.setdefault(row[0], set()).add(row)
        stays |= coded
    table = catalog.load_diagnosis_exports(spark, folder).collect()
    assert sorted(map(tuple, table), key=str) == sorted((r for rows in stays.values() for r in rows), key=str)


# Made-up exports: one is good, one lacks a column, one has a short record, one a word for a number, one no records.
EXPORTS = {
    1: HEAD + '\nE1,1,A,"x,\ny",1\nE1,1,A,"x,\ny",1\nE2,1,B,b,0\n',
    2: "encounter_id,icd10_code\nE1,Z\n",
    3: HEAD + "\nE1,1,Z,z\n",
    4: HEAD + "\nE1,one,Z,z,1\n",
    5: HEAD,
    6: "note," + HEAD + "\nn,E1,7,C,c,-1,surplus\n",
}


def _exports(spark, *ids):
    return spark.createDataFrame([(i, k, c) for i in ids for k, c in enumerate([EXPORTS[i][:60], EXPORTS[i][60:]])], SCHEMA)


def test_rejected_exports_give_no_rows(spark):
    rows = parse_diagnosis_exports(_exports(spark, *EXPORTS)).collect()
    assert sorted(map(tuple, rows)) == [
        (1, "E1", 1, "A", "x,\ny", True), (1, "E1", 1, "A", "x,\ny", True), (1, "E2", 1, "B", "b", False), (6, "E1", 7, "C", "c", True)
    ]
