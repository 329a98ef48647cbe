"""Feed parsing against a per-line Python statement of the reading rules."""

import csv
import datetime as dt
import os
import re

import pytest

from staylens import catalog
from staylens.sources.contracts import ENCOUNTER_COLUMNS
from tests.conftest import DATA_DIR


def py_fields(line):
    return next(csv.reader([line])) if line != "" else [""]


def valid_date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def py_classify(rows):
    lines = {}
    for r in rows:
        lines[(r.file_name, r.arrived_at, r.line_no)] = r.line
    header = {}
    for (f, a, n), line in lines.items():
        if n == 1:
            header[(f, a)] = py_fields(line.lstrip("﻿").removesuffix("\r"))
    good, bad = {}, {}
    for (f, a, n), raw in lines.items():
        if n <= 1:
            continue
        h = header.get((f, a))
        fields = py_fields(raw.lstrip("﻿").removesuffix("\r"))
        if h is None or any(c not in h for c in ENCOUNTER_COLUMNS):
            bad[(f, a, n)] = "missing_column"
            continue
        if len(fields) != len(h):
            bad[(f, a, n)] = "field_count"
            continue
        v = {c: fields[h.index(c)] for c in ENCOUNTER_COLUMNS}
        if v["encounter_id"] == "" or v["patient_id"] == "":
            bad[(f, a, n)] = "empty_id"
        elif (len(v["encounter_id"]) > 20 or len(v["patient_id"]) > 20 or len(v["admission_type"]) > 20
              or len(v["discharge_disposition"]) > 50):
            bad[(f, a, n)] = "too_long"
        elif not (re.fullmatch(r"-?[0-9]{1,18}", v["facility_id"]) and re.fullmatch(r"-?[0-9]{1,18}", v["department_id"])):
            bad[(f, a, n)] = "bad_integer"
        elif valid_date(v["admit_date"]) is None or not (v["discharge_date"] == "" or valid_date(v["discharge_date"])):
            bad[(f, a, n)] = "bad_date"
        else:
            good[(f, a, n)] = (
                v["encounter_id"], v["patient_id"], int(v["facility_id"]), int(v["department_id"]),
                valid_date(v["admit_date"]), valid_date(v["discharge_date"]) if v["discharge_date"] else None,
                v["admission_type"], v["discharge_disposition"],
            )
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_and_quarantine(spark, scale):
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    source = os.path.join(DATA_DIR, scale)
    rows = spark.read.parquet(f"{source}/encounter_feed.parquet").collect()
    good, bad = py_classify(rows)
    got_good = {(r.file_name, r.arrived_at, r.line_no): tuple(r[c] for c in ENCOUNTER_COLUMNS)
                for r in catalog.parse_encounter_feed(spark, source).collect()}
    got_bad = {(r.file_name, r.arrived_at, r.line_no): r.reason
               for r in catalog.feed.quarantine_feed_lines(spark.read.parquet(f"{source}/encounter_feed.parquet")).collect()}
    assert got_good == good
    assert got_bad == bad
