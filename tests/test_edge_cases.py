"""Hand-built stays for the readmission, age and sequencing rules, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.functions.dates import age_at, age_band_key
from staylens.operators import episodes
from staylens.operators.keys import assign_keys

SCHEMA = "encounter_id string, patient_id string, admit_date date, discharge_date date"


def d(s):
    return None if s is None else dt.date.fromisoformat(f"2024-{s}")


# Per case: stays as (admit, discharge) in id order, next-rule flags, any-rule flags.
CASES = {
    "day_30": ([("01-01", "01-05"), ("02-04", "02-05")], [1, 0], [1, 0]),
    "day_31": ([("01-01", "01-05"), ("02-05", "02-06")], [0, 0], [0, 0]),
    "same_day_return": ([("01-01", "01-05"), ("01-05", "01-06")], [0, 0], [0, 0]),
    "transfer_then_return": ([("01-01", "01-05"), ("01-05", "01-08"), ("01-20", "01-22")], [0, 1, 0], [1, 1, 0]),
    "nested_stay": ([("01-01", "01-20"), ("01-10", "01-12"), ("01-25", "01-26")], [0, 1, 0], [1, 1, 0]),
    "open_stay": ([("01-01", None), ("01-10", "01-11")], [0, 0], [0, 0]),
    "discharge_before_admit": ([("01-10", "01-05")], [0], [1]),
    "tied_admit_dates": ([("01-01", "01-01"), ("01-01", "01-03"), ("01-10", "01-11")], [0, 1, 0], [1, 1, 0]),
}


def _stays(spark):
    rows = []
    for case, (stays, _, _) in CASES.items():
        for i, (a, b) in enumerate(stays):
            rows.append((f"{case}-{i}", case, d(a), d(b)))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block_days", [1, 31, 400])
def test_readmission_rules(spark, block_days):
    stays = _stays(spark)
    nxt = {r.encounter_id: r.readmission_30d_flag
           for r in episodes.with_readmission_next(stays, block_days=block_days).collect()}
    any_ = {r.encounter_id: r.readmission_30d_flag
            for r in episodes.with_readmission_any(stays).collect()}
    for case, (ids, want_next, want_any) in CASES.items():
        assert [nxt[f"{case}-{i}"] for i in range(len(ids))] == want_next, case
        assert [any_[f"{case}-{i}"] for i in range(len(ids))] == want_any, case


def test_hot_patient_spanning_many_blocks(spark):
    # One patient with a stay every 20 days for four years, plus a second on the
    # same days: every window crosses block boundaries.
    start = dt.date(2022, 1, 1)
    rows = []
    for i in range(75):
        a = start + dt.timedelta(days=20 * i)
        rows.append((f"H{i:03d}", "HOT", a, a + dt.timedelta(days=3)))
        rows.append((f"T{i:03d}", "HOT", a, None if i % 7 == 0 else a + dt.timedelta(days=1)))
    stays = spark.createDataFrame(rows, SCHEMA)
    got = {r.encounter_id: (r.first_readmit_date, r.readmission_30d_flag)
           for r in episodes.with_readmission_any(stays).collect()}
    admits = sorted(r[2] for r in rows)
    for eid, _, a, dis in rows:
        cands = [x for x in admits if dis is not None and dis < x <= dis + dt.timedelta(days=30)]
        want = (min(cands) if cands else None, 1 if cands else 0)
        assert got[eid] == want, eid
    nxt = {r.encounter_id: r.next_encounter_id for r in episodes.with_next_admission(stays, block_days=31).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    for here, after in zip(ordered, ordered[1:] + [None]):
        assert nxt[here[0]] == (after[0] if after else None)


def test_null_admit_dates_sort_first(spark):
    rows = [("A", "P", None, d("01-02")), ("B", "P", None, None), ("C", "P", d("01-10"), d("01-11"))]
    nxt = {r.encounter_id: r.next_encounter_id
           for r in episodes.with_next_admission(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert nxt == {"A": "B", "B": "C", "C": None}


def test_ages_and_bands(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2023, 2, 28)), (dt.date(2000, 2, 29), dt.date(2023, 3, 1)),
         (dt.date(2030, 1, 1), dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 1))],
        "b date, a date",
    )
    assert [r[0] for r in df.select(age_at("b", "a")).collect()] == [22, 23, -6, None]
    ages = spark.createDataFrame([(x,) for x in [17, 18, 34, 35, 49, 50, 64, 65, -1, None]], "age int")
    assert [r[0] for r in ages.select(age_band_key("age")).collect()] == [1, 2, 2, 3, 3, 4, 4, 5, None, None]


def test_keys_do_not_depend_on_partitioning(spark):
    ids = spark.createDataFrame([(f"P{i:05d}",) for i in range(997)], "patient_id string")
    a = {r.patient_id: r.k for r in assign_keys(ids.repartition(7), ["patient_id"], "k", num_ranges=5).collect()}
    b = {r.patient_id: r.k for r in assign_keys(ids.repartition(3), ["patient_id"], "k", num_ranges=13).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 998))
    assert a["P00000"] == 1 and a["P00996"] == 997
    c = assign_keys(ids, ["patient_id"], "k", start_after=40).agg(F.min("k"), F.max("k")).collect()[0]
    assert (c[0], c[1]) == (41, 1037)


@pytest.mark.parametrize("block_days", [1, 7, 92])
def test_care_episodes(spark, block_days):
    rows = [("1", "P", d("01-01"), d("01-05")), ("2", "P", d("01-05"), d("01-08")), ("3", "P", d("01-20"), None),
            ("4", "P", d("03-01"), d("03-02")), ("5", "Q", d("01-01"), d("01-02"))]
    got = sorted(tuple(r) for r in episodes.care_episodes(spark.createDataFrame(rows, SCHEMA), block_days).collect())
    assert got == [("1", "P", d("01-01"), d("01-08"), 2), ("3", "P", d("01-20"), None, 2), ("5", "Q", d("01-01"), d("01-02"), 1)]


def test_care_episodes_across_blocks_match_single_window(spark):
    start = dt.date(2022, 1, 1)
    rows = []
    for i in range(120):
        a = start + dt.timedelta(days=(i * 37) % 700)
        length = (i * 13) % 25
        rows.append((f"E{i:04d}", f"P{i % 3}", a, None if i % 41 == 0 else a + dt.timedelta(days=length)))
    df = spark.createDataFrame(rows, SCHEMA)
    want = {}
    for p in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == p), key=lambda r: (r[2], r[0]))
        reach, ep = None, None
        for eid, _, a, dis in mine:
            if reach is None or a > reach:
                ep = eid
                want[ep] = [eid, p, a, dis, 1, dis is None]
                reach = dis or dt.date.max
            else:
                w = want[ep]
                w[4] += 1
                w[5] = w[5] or dis is None
                w[3] = None if w[5] else max(w[3], dis)
                reach = max(reach, dis or dt.date.max)
    expected = sorted((w[0], w[1], w[2], w[3], w[4]) for w in want.values())
    for block_days in (5, 31, 400):
        got = sorted(tuple(r) for r in episodes.care_episodes(df, block_days).collect())
        assert got == expected, block_days


def test_calendar_roles(spark):
    from staylens.operators.dimensions import calendar_days, with_calendar

    stays = spark.createDataFrame(
        [("A", "P", d("01-30"), d("02-02")), ("B", "P", d("03-01"), None)], SCHEMA
    )
    cal = calendar_days(stays)
    assert cal.count() == 32
    by_discharge = {r.encounter_id: r.discharge_month_name for r in with_calendar(stays, cal).collect()}
    assert by_discharge == {"A": "February", "B": None}
    by_admit = {r.encounter_id: (r.admit_year_month, r.admit_month_short) for r in with_calendar(stays, cal, "admit").collect()}
    assert by_admit == {"A": ("2024-01", "Jan"), "B": ("2024-03", "Mar")}


def test_metric_registry_matches_dedicated_queries(spark, sf001):
    from staylens import catalog
    from staylens.plans.metrics import evaluate_metrics

    fact = catalog.fact_encounter_outcomes(spark, sf001)
    grain = ["facility_key", "department_key", "diagnosis_key", "age_group"]
    generic = evaluate_metrics(
        fact.where("discharge_count = 1"), ["readmission_count_30d", "readmission_rate_30d"], grain
    )
    dedicated = catalog.readmission_rate_monthly(spark, sf001).select(
        F.col("discharge_month").alias("period"), *grain,
        F.col("readmissions").alias("readmission_count_30d"), F.col("readmission_rate").alias("readmission_rate_30d"),
    )
    assert generic.exceptAll(dedicated).count() == 0 and dedicated.exceptAll(generic).count() == 0
    totals = evaluate_metrics(fact, ["encounter_count", "discharge_count"], period=None).collect()[0]
    kpi = catalog.kpi_summary(spark, sf001).collect()[0]
    assert (totals.encounter_count, totals.discharge_count) == (kpi.stays, kpi.discharges)


def _random_stays(seed: int, n: int = 400):
    import random

    rng = random.Random(seed)
    start = dt.date(2023, 1, 1)
    rows = []
    for i in range(n):
        admit = None if rng.random() < 0.03 else start + dt.timedelta(days=rng.randint(0, 500))
        if admit is None or rng.random() < 0.08:
            discharge = None if rng.random() < 0.5 else start + dt.timedelta(days=rng.randint(0, 500))
        else:
            discharge = admit + dt.timedelta(days=rng.randint(-3, 40))
        rows.append((f"E{i:05d}", f"P{rng.randint(0, 9)}", admit, discharge))
    return rows


def _brute(rows, days=30):
    any_flags, next_flags = {}, {}
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r[1], []).append(r)
    for stays in by_patient.values():
        order = sorted(stays, key=lambda r: (r[2] is not None, r[2] or dt.date.min, r[0]))
        for k, (eid, _, _, dis) in enumerate(order):
            window = [] if dis is None else [
                o[2] for o in stays if o[2] is not None and dis < o[2] <= dis + dt.timedelta(days=days)
            ]
            any_flags[eid] = (min(window) if window else None, 1 if window else 0)
            nxt = order[k + 1][2] if k + 1 < len(order) else None
            next_flags[eid] = int(dis is not None and nxt is not None and dis < nxt <= dis + dt.timedelta(days=days))
    return any_flags, next_flags


@pytest.mark.parametrize("seed,block_days,partitions", [(1, 1, 3), (2, 33, 17), (3, 60, 8), (4, 31, 1)])
def test_readmission_rules_random_histories(spark, seed, block_days, partitions):
    rows = _random_stays(seed)
    want_any, want_next = _brute(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        stays = spark.createDataFrame(rows, SCHEMA)
        got_any = {r.encounter_id: (r.first_readmit_date, r.readmission_30d_flag)
                   for r in episodes.with_readmission_any(stays).collect()}
        got_next = {r.encounter_id: r.readmission_30d_flag
                    for r in episodes.with_readmission_next(stays, block_days=block_days).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got_any == want_any
    assert got_next == want_next
    # The next admission is one of all admissions, so the next rule never flags more.
    assert all(got_next[e] <= got_any[e][1] for e in got_next)


def test_metric_registry_daily_admit_role(spark, sf001):
    from staylens import catalog
    from staylens.plans.metrics import evaluate_metrics

    fact = catalog.fact_encounter_outcomes(spark, sf001)
    generic = evaluate_metrics(fact, ["encounter_count"], ["facility_key", "department_key"], "day", "admit")
    dedicated = catalog.encounter_count_daily(spark, sf001).select(
        F.col("admit_date").alias("period"), "facility_key", "department_key", F.col("encounters").alias("encounter_count")
    )
    assert generic.exceptAll(dedicated).count() == 0 and dedicated.exceptAll(generic).count() == 0
