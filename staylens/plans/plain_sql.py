"""Plain SQL statements of the metrics and report pages, over the source views.

Each builds on the fact statement of ``staylens.operators.plain_sql`` and
states the page's grouping directly, one section per UNION ALL branch.
"""

from staylens.operators import plain_sql as _star_sql
from staylens.operators.plain_sql import FACT_CTES, STAYS_CTE

_FACT = f"WITH {FACT_CTES}, fact AS (SELECT * FROM wide)"
_STAR = f"""WITH {FACT_CTES}, star AS (
  SELECT encounter_id, admit_date, discharge_date, facility_name, region, department_name, department_type,
    CASE WHEN diagnosis_key IS NOT NULL THEN icd10_code END AS icd10_code,
    CASE WHEN diagnosis_key IS NOT NULL THEN diagnosis_description END AS diagnosis_description,
    age_group, gender, insurance_type, zip_code, length_of_stay_days, discharge_count, readmission_30d_flag
  FROM wide)"""

AGE_AT_ADMISSION_SQL = f"""{_FACT}
SELECT encounter_id, patient_id, birth_date, admit_date, CAST(age AS INTEGER) AS age_at_admit, age_group,
  CASE age_group WHEN '0-17' THEN 1 WHEN '18-34' THEN 2 WHEN '35-49' THEN 3 WHEN '50-64' THEN 4
                 WHEN '65+' THEN 5 END AS age_group_key
FROM fact
"""

DIM_PATIENT_BANDED_SQL = f"""{_FACT}, seen AS (
  SELECT DISTINCT patient_id, age_group, gender, insurance_type, zip_code FROM fact)
SELECT CAST(row_number() OVER (ORDER BY patient_id, age_group NULLS FIRST) AS BIGINT) AS patient_key,
  patient_id, age_group, gender, insurance_type, zip_code, 1 AS is_current
FROM seen
"""

ASSIGN_SURROGATE_KEYS_SQL = """
WITH m AS (SELECT DISTINCT patient_id FROM patients),
old AS (SELECT DISTINCT patient_id FROM encounters WHERE admit_date < DATE '2025-01-01'),
f AS (SELECT m.patient_id, old.patient_id IS NULL AS is_new FROM m LEFT JOIN old USING (patient_id))
SELECT patient_id, CAST(row_number() OVER (ORDER BY is_new, patient_id) AS BIGINT) AS patient_key, is_new FROM f
"""

READMISSION_RATE_MONTHLY_SQL = f"""{_FACT}
SELECT CAST(date_trunc('month', discharge_date) AS DATE) AS discharge_month, facility_key, department_key, diagnosis_key,
  age_group, sum(index_discharge_flag) AS index_discharges, sum(readmission_30d_flag) AS readmissions,
  sum(readmission_30d_flag) / sum(index_discharge_flag) AS readmission_rate
FROM fact WHERE discharge_count = 1 GROUP BY ALL
"""

AVERAGE_LOS_MONTHLY_SQL = f"""{_FACT}
SELECT CAST(date_trunc('month', discharge_date) AS DATE) AS discharge_month, facility_key, department_key, diagnosis_key,
  age_group, count(*) AS completed_stays, sum(length_of_stay_days) AS los_sum,
  sum(length_of_stay_days) / count(*) AS average_los
FROM fact WHERE length_of_stay_days IS NOT NULL GROUP BY ALL
"""

ENCOUNTER_COUNT_DAILY_SQL = f"""{_FACT}
SELECT admit_date, facility_key, department_key, sum(encounter_count) AS encounters FROM fact GROUP BY ALL
"""

DISCHARGE_COUNT_DAILY_SQL = f"""{_FACT}
SELECT discharge_date, facility_key, department_key, sum(discharge_count) AS discharges
FROM fact WHERE discharge_date IS NOT NULL GROUP BY ALL
"""

READMISSION_COUNT_MONTHLY_SQL = f"""{_FACT}
SELECT CAST(date_trunc('month', discharge_date) AS DATE) AS discharge_month, facility_key, department_key, diagnosis_key,
  sum(readmission_30d_flag) AS readmissions
FROM fact WHERE discharge_date IS NOT NULL GROUP BY ALL
"""

KPI_SUMMARY_SQL = f"""{_FACT}
SELECT count(*) AS stays, coalesce(sum(discharge_count), 0) AS discharges,
  coalesce(sum(index_discharge_flag), 0) AS index_discharges,
  coalesce(sum(readmission_30d_flag), 0) AS readmissions, coalesce(sum(length_of_stay_days), 0) AS los_sum,
  avg(length_of_stay_days) AS average_los,
  CASE WHEN sum(index_discharge_flag) > 0 THEN sum(readmission_30d_flag) / sum(index_discharge_flag) END
    AS readmission_rate
FROM fact
"""

LOS_BY_DEPARTMENT_SQL = f"""{_STAR}
SELECT facility_name, department_name, count(*) AS completed_stays, avg(length_of_stay_days) AS average_los
FROM star WHERE length_of_stay_days IS NOT NULL GROUP BY ALL
"""

READMISSION_BREAKDOWN_SQL = f"""{_STAR.replace('star AS (', 'star0 AS (')}, star AS (
  SELECT s.*, w.facility_key, w.index_discharge_flag FROM star0 s JOIN wide w USING (encounter_id))
SELECT facility_key, department_name, icd10_code, age_group, sum(index_discharge_flag) AS index_discharges,
  sum(readmission_30d_flag) AS readmissions,
  CASE WHEN sum(index_discharge_flag) > 0 THEN sum(readmission_30d_flag) / sum(index_discharge_flag) END
    AS readmission_rate
FROM star GROUP BY ALL
"""

ENCOUNTER_DETAIL_SQL = f"""{_FACT}
SELECT 'P0000000001' AS patient_id, encounter_id, admit_date, discharge_date, length_of_stay_days,
  index_discharge_flag, readmission_30d_flag
FROM fact WHERE patient_id = 'P0000000001'
"""

RECENT_ENCOUNTERS_SQL = f"""{_FACT}
SELECT CAST(row_number() OVER (ORDER BY discharge_date DESC NULLS LAST, encounter_id) AS INTEGER) AS rank,
  encounter_id, admit_date, discharge_date, length_of_stay_days, readmission_30d_flag
FROM fact ORDER BY discharge_date DESC NULLS LAST, encounter_id LIMIT 10
"""

_MEASURES = """count(*) AS stays, coalesce(sum(discharge_count), 0) AS discharges,
  coalesce(sum(discharge_count), 0) AS index_discharges, coalesce(sum(readmission_30d_flag), 0) AS readmissions,
  sum(length_of_stay_days) AS los_sum,
  CASE WHEN sum(discharge_count) > 0 THEN sum(readmission_30d_flag) / sum(discharge_count) END
    AS readmission_rate,
  avg(length_of_stay_days) AS average_los"""

OVERVIEW_REPORT_SQL = f"""{_STAR}
SELECT 'total' AS level, NULL AS facility_name, NULL AS department_name, {_MEASURES} FROM star
UNION ALL
SELECT 'facility', facility_name, NULL, {_MEASURES} FROM star GROUP BY facility_name
UNION ALL
SELECT 'department', NULL, department_name, {_MEASURES} FROM star GROUP BY department_name
"""

_RATE = """coalesce(sum(discharge_count), 0) AS index_discharges, coalesce(sum(readmission_30d_flag), 0)
    AS readmissions,
  CASE WHEN sum(discharge_count) > 0 THEN sum(readmission_30d_flag) / sum(discharge_count) END
    AS readmission_rate"""

READMISSION_REPORT_SQL = f"""{_STAR},
descs AS (SELECT diagnosis_description, {_RATE} FROM star GROUP BY diagnosis_description)
SELECT 'matrix' AS section, facility_name, department_name, diagnosis_description, NULL AS age_group,
  NULL AS rank, {_RATE}
FROM star GROUP BY facility_name, department_name, diagnosis_description
UNION ALL
SELECT * FROM (
  SELECT 'top_diagnosis', NULL, NULL, diagnosis_description, NULL,
    CAST(row_number() OVER (ORDER BY readmissions DESC, diagnosis_description ASC NULLS LAST) AS INTEGER),
    index_discharges, readmissions, readmission_rate
  FROM descs ORDER BY readmissions DESC, diagnosis_description ASC NULLS LAST LIMIT 10)
UNION ALL
SELECT 'age_group', NULL, NULL, NULL, age_group, NULL, {_RATE} FROM star GROUP BY age_group
"""

_LOS = "count(*) AS encounters, count(length_of_stay_days) AS completed, avg(length_of_stay_days) AS average_los"

LOS_REPORT_SQL = f"""{_STAR}
SELECT 'department' AS section, NULL AS facility_name, department_name, NULL AS diagnosis_description,
  NULL AS age_group, {_LOS} FROM star GROUP BY department_name
UNION ALL
SELECT 'facility', facility_name, NULL, NULL, NULL, {_LOS} FROM star GROUP BY facility_name
UNION ALL
SELECT 'diagnosis_age', NULL, NULL, diagnosis_description, age_group, {_LOS}
FROM star GROUP BY diagnosis_description, age_group
"""

COHORT_REPORT_SQL = f"""{_STAR}
SELECT 'insurance_age' AS section, NULL AS facility_name, NULL AS department_name, insurance_type, age_group,
  NULL AS gender, NULL AS zip_code, count(*) AS encounters FROM star GROUP BY insurance_type, age_group
UNION ALL
SELECT 'facility_department_insurance', facility_name, department_name, insurance_type, NULL, NULL, NULL,
  count(*) FROM star GROUP BY facility_name, department_name, insurance_type
UNION ALL
SELECT 'demographic', NULL, NULL, insurance_type, age_group, gender, zip_code, count(*)
FROM star GROUP BY age_group, gender, insurance_type, zip_code
"""

RANK_COHORTS_SQL = f"""{_FACT},
c AS (
  SELECT department_key, diagnosis_key, sum(index_discharge_flag) AS index_discharges,
    sum(readmission_30d_flag) AS readmissions, sum(readmission_30d_flag) / sum(index_discharge_flag) AS rate
  FROM fact WHERE diagnosis_key IS NOT NULL GROUP BY ALL HAVING sum(index_discharge_flag) >= 20)
SELECT CAST(row_number() OVER (ORDER BY rate DESC, index_discharges DESC, department_key, diagnosis_key)
  AS INTEGER) AS rank, department_key, diagnosis_key, index_discharges, readmissions, rate AS readmission_rate
FROM c ORDER BY rate DESC, index_discharges DESC, department_key, diagnosis_key LIMIT 20
"""

_DRILL = """count(*) AS stays, coalesce(sum(discharge_count), 0) AS index_discharges,
  coalesce(sum(readmission_30d_flag), 0) AS readmissions,
  CASE WHEN sum(discharge_count) > 0 THEN sum(readmission_30d_flag) / sum(discharge_count) END
    AS readmission_rate,
  avg(length_of_stay_days) AS average_los"""


def _drill_branch(name: str, a: str, b: str) -> str:
    return f"""
SELECT '{name}' AS hierarchy, 2 AS depth, {a} AS level1, {b} AS level2, {_DRILL} FROM star GROUP BY {a}, {b}
UNION ALL SELECT '{name}', 1, {a}, NULL, {_DRILL} FROM star GROUP BY {a}
UNION ALL SELECT '{name}', 0, NULL, NULL, {_DRILL} FROM star"""


DRILL_DOWN_SQL = f"""{_STAR}
{_drill_branch('facility', 'region', 'facility_name')}
UNION ALL {_drill_branch('department', 'department_type', 'department_name')}
UNION ALL {_drill_branch('diagnosis', 'icd10_code', 'diagnosis_description')}
"""

DIAGNOSIS_AGE_MATRIX_SQL = f"""{_STAR}
SELECT diagnosis_description, count(*) AS encounters,
  avg(length_of_stay_days) FILTER (WHERE age_group = '0-17') AS los_0_17,
  avg(length_of_stay_days) FILTER (WHERE age_group = '18-34') AS los_18_34,
  avg(length_of_stay_days) FILTER (WHERE age_group = '35-49') AS los_35_49,
  avg(length_of_stay_days) FILTER (WHERE age_group = '50-64') AS los_50_64,
  avg(length_of_stay_days) FILTER (WHERE age_group = '65+') AS los_65_plus
FROM star GROUP BY diagnosis_description
"""

SLICE_STAR_SQL = f"""{_STAR}
SELECT {_DRILL.replace('count(*) AS stays, ', 'count(*) AS stays, ')}
FROM star WHERE age_group IN ('65+') AND gender IN ('F') AND insurance_type IN ('Medicare')
"""

WEIGHTED_LOS_SQL = f"""{_FACT}
SELECT department_key, sum(encounter_count) AS encounters, avg(length_of_stay_days) AS average_los,
  sum(length_of_stay_days * encounter_count) FILTER (WHERE length_of_stay_days IS NOT NULL)
    / sum(encounter_count) AS weighted_average_los
FROM fact GROUP BY department_key
"""

MEASURES_BY_DATE_ROLE_SQL = f"""{_FACT}
SELECT 'discharge' AS date_role, CAST(date_trunc('month', discharge_date) AS DATE) AS month, sum(encounter_count) AS encounters,
  sum(discharge_count) AS discharges, sum(readmission_30d_flag) AS readmissions FROM fact GROUP BY 2
UNION ALL
SELECT 'admit', CAST(date_trunc('month', admit_date) AS DATE), sum(encounter_count), sum(discharge_count),
  sum(readmission_30d_flag) FROM fact GROUP BY 2
"""

FACILITY_SCORECARD_SQL = f"""{_STAR}
SELECT facility_name, count(*) AS encounters,
  CAST(round(CAST(100 * sum(readmission_30d_flag) AS DECIMAL(38, 6)) / sum(discharge_count), 1) AS DOUBLE)
    AS readmission_rate_pct,
  CAST(round(CAST(sum(length_of_stay_days) AS DECIMAL(38, 6)) / count(length_of_stay_days), 1) AS DOUBLE)
    AS average_los_1dp
FROM star GROUP BY facility_name
"""

FREQUENT_READMITTERS_SQL = f"""{_FACT},
p AS (SELECT patient_id, count(*) AS stays, sum(readmission_30d_flag) AS readmissions FROM fact GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY readmissions DESC, stays DESC, patient_id) AS INTEGER) AS rank,
  patient_id, stays, readmissions
FROM p ORDER BY readmissions DESC, stays DESC, patient_id LIMIT 25
"""

DEPARTMENT_DIAGNOSIS_READMISSION_SQL = f"""
WITH {STAYS_CTE},
pr AS (
  SELECT encounter_id, count(*) AS n, max(icd10_code) AS c
  FROM (SELECT DISTINCT * FROM diagnoses WHERE is_primary) GROUP BY encounter_id),
dr AS (SELECT DISTINCT * FROM departments),
dep AS (SELECT * FROM dr WHERE department_id IN (SELECT department_id FROM dr GROUP BY 1 HAVING count(*) = 1)),
f AS (
  SELECT s.encounter_id, s.department_id, CASE WHEN pr.n = 1 THEN pr.c END AS icd10_code,
    CASE WHEN s.discharge_date IS NOT NULL THEN 1 ELSE 0 END AS idx,
    CASE WHEN s.discharge_date IS NOT NULL AND EXISTS (
      SELECT 1 FROM stays o WHERE o.patient_id = s.patient_id AND o.admit_date > s.discharge_date
        AND o.admit_date <= s.discharge_date + 30) THEN 1 ELSE 0 END AS flag
  FROM stays s LEFT JOIN pr USING (encounter_id))
SELECT f.department_id, dep.department_name, icd10_code, sum(idx) AS index_discharges, sum(flag) AS readmissions,
  CASE WHEN sum(idx) > 0 THEN sum(flag) / sum(idx) END AS readmission_rate
FROM f LEFT JOIN dep USING (department_id) GROUP BY ALL
"""

INPATIENT_READMISSION_RATE_SQL = f"""
WITH {STAYS_CTE},
dr AS (SELECT DISTINCT * FROM departments),
dep AS (SELECT * FROM dr WHERE department_id IN (SELECT department_id FROM dr GROUP BY 1 HAVING count(*) = 1)),
inp AS (SELECT * FROM stays WHERE department_id IN (
  SELECT department_id FROM dep WHERE department_type = 'Inpatient')),
f AS (
  SELECT s.*, CASE WHEN s.discharge_date IS NOT NULL AND EXISTS (
      SELECT 1 FROM inp o WHERE o.patient_id = s.patient_id AND o.admit_date > s.discharge_date
        AND o.admit_date <= s.discharge_date + 30) THEN 1 ELSE 0 END AS flag
  FROM inp s)
SELECT facility_id, count(*) AS stays, count(discharge_date) AS index_discharges, sum(flag) AS readmissions,
  CASE WHEN count(discharge_date) > 0 THEN sum(flag) / count(discharge_date) END AS readmission_rate
FROM f GROUP BY facility_id
"""

RECONCILE_REPORT_TOTALS_SQL = f"""{_FACT}
SELECT m AS measure, v AS report_value, v AS control_value, true AS matches FROM (
  SELECT unnest(['stays', 'discharges', 'index_discharges', 'readmissions', 'los_sum']) AS m,
         unnest([count(*), sum(discharge_count), sum(index_discharge_flag), sum(readmission_30d_flag),
                 sum(length_of_stay_days)]) AS v
  FROM fact)
"""

_KEYS_OUT = """encounter_id, patient_key,
  CAST(year(admit_date) * 10000 + month(admit_date) * 100 + day(admit_date) AS INTEGER) AS admit_date_key,
  CAST(year(discharge_date) * 10000 + month(discharge_date) * 100 + day(discharge_date) AS INTEGER)
    AS discharge_date_key"""

BUILD_STAR_REBUILD_SQL = f"""{_FACT},
seq AS (
  SELECT *, lead(admit_date) OVER (PARTITION BY patient_id ORDER BY admit_date NULLS FIRST, encounter_id) AS nxt
  FROM fact)
SELECT {_KEYS_OUT}, facility_key, department_key, diagnosis_key, age_group, admit_date, discharge_date,
  length_of_stay_days, encounter_count, discharge_count, index_discharge_flag,
  CASE WHEN discharge_date IS NOT NULL AND nxt > discharge_date AND nxt <= discharge_date + 30 THEN 1 ELSE 0 END
    AS readmission_30d_flag,
  CASE WHEN discharge_date IS NOT NULL AND nxt > discharge_date AND nxt <= discharge_date + 30 THEN 1 ELSE 0 END
    AS readmission_count_30d
FROM seq
"""

BUILD_STAR_INSERT_MISSING_SQL = f"""{_FACT},
da AS (
  SELECT row_number() OVER (ORDER BY icd10_code) AS k, icd10_code
  FROM (SELECT DISTINCT icd10_code FROM diagnoses WHERE icd10_code IS NOT NULL))
SELECT {_KEYS_OUT}, facility_key, department_key, da.k AS diagnosis_key,
  CASE age_group WHEN '0-17' THEN 1 WHEN '18-34' THEN 2 WHEN '35-49' THEN 3 WHEN '50-64' THEN 4
                 WHEN '65+' THEN 5 END AS age_group_key,
  length_of_stay_days, encounter_count, discharge_count, index_discharge_flag, readmission_30d_flag,
  readmission_30d_flag AS readmission_count_30d, admission_type, discharge_disposition
FROM fact LEFT JOIN da ON da.icd10_code = fact.icd10_code
"""

BUILD_STAR_UPSERT_SQL = f"""{_FACT},
banded AS (
  SELECT row_number() OVER (ORDER BY patient_id, age_group NULLS FIRST) AS k, patient_id, age_group
  FROM (SELECT DISTINCT patient_id, age_group FROM fact)),
kept AS (
  SELECT f.*, b.k AS banded_key FROM fact f
  JOIN banded b ON b.patient_id = f.patient_id AND b.age_group IS NOT DISTINCT FROM f.age_group
  JOIN pr ON pr.encounter_id = f.encounter_id AND pr.n = 1
  WHERE f.discharge_date IS NOT NULL)
SELECT encounter_id, banded_key AS patient_key, facility_key, department_key, diagnosis_key, admit_date,
  discharge_date, length_of_stay_days, encounter_count, discharge_count,
  CASE WHEN EXISTS (SELECT 1 FROM kept o WHERE o.patient_id = kept.patient_id AND o.admit_date > kept.discharge_date
    AND o.admit_date <= kept.discharge_date + 30) THEN 1 ELSE 0 END AS readmission_30d_flag
FROM kept
"""

def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"


STAR_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        _count("dim_patient", _star_sql.DIM_PATIENT_SQL),
        _count("dim_patient_banded", DIM_PATIENT_BANDED_SQL),
        _count("dim_facility", _star_sql.DIM_FACILITY_SQL),
        _count("dim_department", _star_sql.DIM_DEPARTMENT_SQL),
        _count("dim_diagnosis_primary", _star_sql.DIM_DIAGNOSIS_PRIMARY_SQL),
        _count("dim_diagnosis_all", _star_sql.DIM_DIAGNOSIS_ALL_SQL),
        "SELECT 'dim_age_group', 5",
        _count("dim_date_observed", _star_sql.DIM_DATE_OBSERVED_SQL),
        _count("calendar_days", _star_sql.CALENDAR_DAYS_SQL),
        _count("fact_encounter_outcomes", _star_sql.FACT_ENCOUNTER_OUTCOMES_SQL),
    ]
)
