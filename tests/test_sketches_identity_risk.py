"""Sketch accuracy, identity clusters and the risk model against exact or brute-force answers."""

import math
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from staylens import catalog
from tests.conftest import duck


def test_distinct_patients_within_bounds(spark, sf001):
    got = {(r.facility_id, r.admit_month): (r.stays, r.distinct_patients)
           for r in catalog.approx_distinct_patients(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.execute(
        "SELECT facility_id, CAST(date_trunc('month', admit_date) AS DATE), count(*), count(DISTINCT patient_id) "
        "FROM encounters WHERE admit_date IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for fac, month, stays, distinct in exact:
        g_stays, g_distinct = got[(fac, month)]
        assert g_stays == stays
        if distinct < 100:
            assert g_distinct == distinct
        else:
            assert abs(g_distinct - distinct) <= 0.05 * distinct


def test_los_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    values = defaultdict(list)
    rows = con.execute(
        "WITH e AS (SELECT DISTINCT * FROM encounters), u AS (SELECT encounter_id FROM e GROUP BY 1 HAVING count(*) = 1) "
        "SELECT department_id, discharge_date - admit_date FROM e JOIN u USING (encounter_id) "
        "WHERE discharge_date IS NOT NULL AND admit_date IS NOT NULL"
    ).fetchall()
    for dep, los in rows:
        values[dep].append(los)
    for r in catalog.approx_los_quantiles(spark, sf001).collect():
        vs = sorted(values[r.department_id])
        n = len(vs)
        assert r.completed == n
        for q, got in ((0.5, r.los_p50), (0.9, r.los_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, "not an observed value"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_codes_exact(spark, sf001):
    con = duck(sf001)
    want = con.execute(
        "SELECT icd10_code, count(*) AS n FROM diagnoses WHERE is_primary AND icd10_code IS NOT NULL "
        "GROUP BY 1 ORDER BY n DESC, icd10_code LIMIT 20"
    ).fetchall()
    got = [(r.icd10_code, r.approx_rows) for r in sorted(catalog.approx_top_primary_codes(spark, sf001).collect(), key=lambda r: r.rank)]
    assert got == want


def test_identity_clusters_match_union_find(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/patients.parquet").select("patient_id", "mrn").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    members = set()
    for r in rows:
        if r.mrn is None:
            continue
        members.add(r.patient_id)
        a, b = find(("p", r.patient_id)), find(("m", r.mrn.strip()))
        if a != b:
            parent[a] = b
    groups = defaultdict(set)
    mrns = defaultdict(set)
    for r in rows:
        if r.mrn is not None:
            root = find(("p", r.patient_id))
            groups[root].add(r.patient_id)
            mrns[root].add(r.mrn.strip())
    want = {}
    for root, ids in groups.items():
        if len(ids) >= 2:
            for p in ids:
                want[p] = (min(ids), len(ids), len(mrns[root]))
    got = {r.patient_id: (r.cluster_id, r.cluster_size, r.mrn_count)
           for r in catalog.patient_identity_clusters(spark, sf001).collect()}
    assert got == want


def test_risk_scores_quality(spark, sf001):
    scores = {r.encounter_id: r.risk_score for r in catalog.readmission_risk_scores(spark, sf001).collect()}
    star = catalog.star_view(spark, sf001)
    labels = {r.encounter_id: r.readmission_30d_flag for r in star.where(
        "discharge_date BETWEEN DATE'2025-07-01' AND DATE'2025-11-30'").collect()}
    train = star.where("discharge_date < DATE'2025-07-01'").agg({"readmission_30d_flag": "avg"}).collect()[0][0]
    assert set(scores) == set(labels)
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    assert abs(sum(scores.values()) / len(scores) - train) <= 0.05
    pos = [s for e, s in scores.items() if labels[e] == 1]
    neg = [s for e, s in scores.items() if labels[e] == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.5


def test_identity_long_chain(spark):
    from staylens.operators.identity import patient_identity_clusters

    # A made-up chain of 300 registrations, each sharing a record number with the next.
    rows = [(f"P{i:04d}", f"M{i // 2:04d}" if i % 2 == 0 else f"M{(i + 1) // 2:04d}") for i in range(300)]
    rows += [(f"P{i:04d}", f"M{i // 2 + 1:04d}") for i in range(0, 300, 2)]
    rows += [("Q0001", None), ("Q0002", " lone ")]
    df = spark.createDataFrame(rows, "patient_id string, mrn string")
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in patient_identity_clusters(df).collect()}
    assert len(got) == 300
    assert set(got.values()) == {("P0000", 300)}


def test_prior_admissions_equal_counting_by_hand(spark):
    from staylens.operators.risk import with_prior_admissions

    days = [0, 0, 1, 364, 365, 366, 366, 731, None]
    rows = [(f"{p}{i}", p, d) for p in ("a", "b", None) for i, d in enumerate(days if p != "b" else days[3:])]
    stays = spark.createDataFrame(rows, "encounter_id string, patient_id string, d int").selectExpr("*", "date_add(DATE'2024-01-01', d) AS admit_date")
    got = {r.encounter_id: r.prior_admissions for r in with_prior_admissions(stays).collect()}
    assert got == {e: sum(q == p and None not in (d, x) and 1 <= d - x <= 365 for _, q, x in rows) for e, p, d in rows}


def test_risk_features_compute_their_stays_once(spark):
    from staylens.operators.risk import CATEGORICAL, risk_features

    read = spark.sparkContext.accumulator(0)

    def seen(stay):
        read.add(1)
        return stay

    stays = spark.range(50).select(
        F.udf(seen)(F.col("id").cast("string")).alias("encounter_id"), F.lit("p").alias("patient_id"), *[F.lit("x").alias(c) for c in CATEGORICAL],
        F.expr("date_add(DATE'2024-01-01', int(id))").alias("admit_date"), F.expr("date_add(DATE'2024-01-02', int(id))").alias("discharge_date"),
        F.lit(1).alias("length_of_stay_days"), F.lit(1).alias("readmission_30d_flag"),
    )
    assert len(risk_features(stays).collect()) == 50
    assert read.value == 50
