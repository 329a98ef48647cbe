"""CSV sources: binding by header name, typing by contract and the all-or-nothing load."""

import os
import tempfile

import pytest
from staylens.sources.contracts import CONTRACTS, TableContract
from staylens.sources.csv import FIELD_COUNT, MissingColumnsError, append, apply_contract, ensure_table, read_csv

# Made-up sample rows for the test, in the five source layouts.
GOOD = {
    "facilities": "\ufefffacility_id,facility_name,region\n1,North General,North\n2,\"South, Annex\",South\n",
    "departments": "department_id,facility_id,department_name,department_type,bed_count,extra\n"
    "101,1,Cardiology,Inpatient,20,x\n201,2,Clinic,Outpatient,5,y\n",
    "patients": "patient_id,mrn,birth_date,gender,insurance_type,zip_code\n"
    "P001,M1,1954-03-12,F,Medicare,00501\nP002,M2,1977-09-21,M,\"Say \"\"hi\"\"\",02139\n",
    "encounters": "patient_id,encounter_id,facility_id,department_id,admit_date,discharge_date,admission_type,"
    "discharge_disposition\nP001,E1,1,101,2026-01-03,2026-01-07,Emergency,Home\nP002,E2,2,201,2026-01-05,,Urgent,\n",
    "diagnoses": "encounter_id,diagnosis_sequence,icd10_code,diagnosis_description,is_primary\n"
    "E1,1,I50.9,Heart failure,2\nE2,1,J18.9,Pneumonia,1\nE2,2,R07.9,Chest pain,0\n",
}


def _write(files):
    root = tempfile.mkdtemp(prefix="staylens-csv-")
    paths = {}
    for name, text in files.items():
        os.makedirs(f"{root}/{name}")
        with open(f"{root}/{name}/part.csv", "w", encoding="utf-8") as fh:
            fh.write(text)
        paths[name] = f"{root}/{name}"
    return root, paths


def test_binding_and_typing(spark):
    _, paths = _write(GOOD)
    patients = apply_contract(read_csv(spark, paths["patients"], CONTRACTS["patients"]), CONTRACTS["patients"])
    rows = {r.patient_id: r for r in patients.collect()}
    assert rows["P001"].zip_code == "00501"
    assert rows["P002"].insurance_type == 'Say "hi"'
    assert all(r._bad_columns == [] for r in rows.values())
    diag = apply_contract(read_csv(spark, paths["diagnoses"], CONTRACTS["diagnoses"]), CONTRACTS["diagnoses"])
    assert {(r.encounter_id, r.diagnosis_sequence): r.is_primary for r in diag.collect()} == {
        ("E1", 1): True, ("E2", 1): True, ("E2", 2): False}
    enc = apply_contract(read_csv(spark, paths["encounters"], CONTRACTS["encounters"]), CONTRACTS["encounters"])
    e2 = [r for r in enc.collect() if r.encounter_id == "E2"][0]
    assert e2.discharge_date is None and e2.discharge_disposition == "" and e2._bad_columns == []
    facilities = read_csv(spark, paths["facilities"], CONTRACTS["facilities"]).collect()
    assert sorted(r.facility_name for r in facilities) == ["North General", "South, Annex"]


def test_missing_column_fails(spark):
    _, paths = _write({"facilities": "facility_id,facility_name\n1,A\n"})
    with pytest.raises(MissingColumnsError):
        read_csv(spark, paths["facilities"], CONTRACTS["facilities"])


def test_each_file_is_bound_by_its_own_header(spark):
    """Made-up files with other column orders, a repeated header, and short and long lines."""
    root, paths = _write({"facilities": "facility_id,facility_name,region\n1,North,N\n2,Short\n3,Long,L,more\n\n"})
    with open(f"{paths['facilities']}/other.csv", "w", encoding="utf-8") as fh:
        fh.write("\ufeffregion,note,facility_id,facility_name\r\nS,x,4,South\r\nregion,note,facility_id,facility_name\r\nE,,5,\r\n")
    contract = CONTRACTS["facilities"]
    rows = sorted(map(tuple, apply_contract(read_csv(spark, paths["facilities"], contract), contract).collect()), key=str)
    assert rows == sorted(
        [(1, "North", "N", []), (4, "South", "S", []), (5, "", "E", [])] + 2 * [(None, "", "", [FIELD_COUNT])], key=str
    )
    with open(f"{paths['facilities']}/third.csv", "w", encoding="utf-8") as fh:
        fh.write("facility_id,region\n6,W\n")
    with pytest.raises(MissingColumnsError):
        read_csv(spark, paths["facilities"], contract)


def test_appended_rows_take_defaults(spark):
    contract = TableContract("counts", (("stay", "string"), ("encounter_count", "int"), ("note", "string")), ("stay",), defaults={"encounter_count": "1"})
    location = tempfile.mkdtemp(prefix="staylens-table-")
    for _ in range(2):
        ensure_table(spark, "stay_counts", contract, location)
    try:
        append(spark.createDataFrame([("x", "E1")], "note string, stay string"), "stay_counts")
        append(spark.createDataFrame([("E2", 5)], "stay string, encounter_count int"), "stay_counts")
        append(spark.createDataFrame([], "stay string"), "stay_counts")
        assert sorted(map(tuple, spark.table("stay_counts").collect())) == [("E1", 1, "x"), ("E2", 5, None)]
    finally:
        spark.sql("DROP TABLE stay_counts")
