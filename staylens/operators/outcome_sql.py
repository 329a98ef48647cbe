"""Plain SQL statements of the capacity and outcome studies, over the source views.

They state each result directly, for example one row per bed and day, where the operators count events.
"""

from staylens.operators.plain_sql import FACT_CTES, STAYS_CTE

_DEPARTMENTS = """dep AS (
  SELECT department_id, any_value(bed_count) AS bed_count FROM (SELECT DISTINCT * FROM departments)
  GROUP BY department_id HAVING count(*) = 1)"""

BED_OCCUPANCY_MONTHLY_SQL = f"""
WITH {STAYS_CTE}, {_DEPARTMENTS},
dated AS (SELECT * FROM stays WHERE admit_date IS NOT NULL),
last AS (SELECT greatest(max(admit_date), max(discharge_date)) AS d FROM dated),
beds AS (
  SELECT department_id, CAST(unnest(generate_series(admit_date, coalesce(discharge_date - 1, last.d), INTERVAL 1 DAY)) AS DATE) AS day
  FROM dated, last),
days AS (SELECT department_id, day, count(*) AS n FROM beds GROUP BY ALL),
months AS (
  SELECT department_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(n) AS BIGINT) AS bed_days, max(n) AS peak_census
  FROM days GROUP BY ALL)
SELECT department_id, month, bed_days, peak_census, bed_count,
  CASE WHEN bed_count <> 0 THEN bed_days / (bed_count * day(last_day(month))) END AS occupancy_rate
FROM months LEFT JOIN dep USING (department_id)
"""

LONG_STAY_OUTLIERS_SQL = f"""
WITH {STAYS_CTE},
m AS (SELECT *, CAST(discharge_date - admit_date AS INTEGER) AS los FROM stays WHERE discharge_date - admit_date IS NOT NULL),
p AS (SELECT department_id, quantile_disc(los, 0.9) AS p90 FROM m GROUP BY 1)
SELECT encounter_id, patient_id, department_id, admit_date, discharge_date, los, p90 FROM m JOIN p USING (department_id) WHERE los > p90
"""

COMORBIDITY_READMISSION_RATES_SQL = f"""
WITH {STAYS_CTE},
pr AS (
  SELECT encounter_id, max(icd10_code) AS code FROM (SELECT DISTINCT * FROM diagnoses WHERE is_primary)
  GROUP BY 1 HAVING count(*) = 1),
s AS (
  SELECT encounter_id, code, CAST(EXISTS (
    SELECT 1 FROM stays o WHERE o.patient_id = stays.patient_id AND o.admit_date > stays.discharge_date
      AND o.admit_date <= stays.discharge_date + 30) AS INTEGER) AS flag
  FROM stays JOIN pr USING (encounter_id) WHERE discharge_date IS NOT NULL AND code IS NOT NULL),
sec AS (
  SELECT DISTINCT s.*, d.icd10_code AS other FROM s JOIN diagnoses d USING (encounter_id)
  WHERE NOT d.is_primary AND d.icd10_code <> s.code),
pairs AS (SELECT code, other, count(*) AS n, sum(flag) AS r FROM sec GROUP BY ALL)
SELECT p.code, p.other, p.n, CAST(p.r AS BIGINT), p.r / p.n, count(s.encounter_id), avg(s.flag)
FROM pairs p LEFT JOIN s ON s.code = p.code AND NOT EXISTS (
  SELECT 1 FROM sec WHERE sec.encounter_id = s.encounter_id AND sec.other = p.other)
GROUP BY ALL
"""

CASE_MIX_ADJUSTED_READMISSION_SQL = f"""
WITH {FACT_CTES},
s AS (
  SELECT facility_id, readmission_30d_flag AS f, avg(readmission_30d_flag) OVER (
    PARTITION BY age_group, CASE WHEN diagnosis_key IS NOT NULL THEN icd10_code END) AS e
  FROM wide WHERE index_discharge_flag = 1)
SELECT facility_id, count(*), CAST(sum(f) AS BIGINT), sum(e), CASE WHEN sum(e) > 0 THEN sum(f) / sum(e) END,
  CASE WHEN sum(e) > 0 THEN sum(f) / sum(e) END * (SELECT avg(f) FROM s)
FROM s GROUP BY 1
"""
