"""Plain SQL statements of what the stay, dimension and fact operators compute.

They run on any SQL engine that has the source tables as views (tests use an
in-process DuckDB) and state each result independently of the Spark plans:
correlated subqueries instead of block-partitioned windows, global numbering
instead of range-partitioned keys.
"""

# Encounter ids with exactly one distinct row.
STAYS_CTE = """
enc AS (SELECT DISTINCT * FROM encounters),
stays AS (
  SELECT e.* FROM enc e
  JOIN (SELECT encounter_id FROM enc GROUP BY encounter_id HAVING count(*) = 1) u USING (encounter_id)
)"""

DIM_DATE_OBSERVED_SQL = """
WITH d AS (
  SELECT admit_date AS date_value FROM encounters WHERE admit_date IS NOT NULL
  UNION SELECT discharge_date FROM encounters WHERE discharge_date IS NOT NULL
)
SELECT CAST(year(date_value) * 10000 + month(date_value) * 100 + day(date_value) AS INTEGER) AS date_key,
       date_value,
       CAST(year(date_value) AS INTEGER) AS calendar_year,
       CAST(quarter(date_value) AS INTEGER) AS calendar_quarter,
       CAST(month(date_value) AS INTEGER) AS month_number,
       monthname(date_value) AS month_name,
       CAST(day(date_value) AS INTEGER) AS day_of_month
FROM d
"""

CALENDAR_DAYS_SQL = """
WITH b AS (
  SELECT least(min(admit_date), min(discharge_date)) AS lo, greatest(max(admit_date), max(discharge_date)) AS hi
  FROM encounters
),
days AS (SELECT CAST(g.d AS DATE) AS date_value FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d))
SELECT date_value,
       CAST(year(date_value) * 10000 + month(date_value) * 100 + day(date_value) AS INTEGER) AS date_key,
       CAST(year(date_value) AS INTEGER) AS calendar_year,
       CAST(quarter(date_value) AS INTEGER) AS calendar_quarter,
       CAST(month(date_value) AS INTEGER) AS month_number,
       monthname(date_value) AS month_name,
       left(monthname(date_value), 3) AS month_short,
       strftime(date_value, '%Y-%m') AS year_month,
       CAST(day(date_value) AS INTEGER) AS day_of_month
FROM days
"""


def _numbered_dimension(table: str, key: str, surrogate: str, attributes: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT * FROM {table}),
u AS (SELECT * FROM r WHERE {key} IN (SELECT {key} FROM r GROUP BY {key} HAVING count(*) = 1))
SELECT CAST(row_number() OVER (ORDER BY {key}) AS BIGINT) AS {surrogate}, {key}, {attributes} FROM u
"""


DIM_PATIENT_SQL = _numbered_dimension(
    "patients", "patient_id", "patient_key", "mrn, birth_date, gender, insurance_type, zip_code"
)
DIM_FACILITY_SQL = _numbered_dimension("facilities", "facility_id", "facility_key", "facility_name, region")
DIM_DEPARTMENT_SQL = _numbered_dimension(
    "departments", "department_id", "department_key", "facility_id, department_name, department_type, bed_count"
)

DIM_DIAGNOSIS_PRIMARY_SQL = """
WITH p AS (
  SELECT DISTINCT icd10_code, diagnosis_description FROM diagnoses WHERE is_primary AND icd10_code IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY icd10_code, diagnosis_description NULLS FIRST) AS BIGINT) AS diagnosis_key,
       icd10_code, diagnosis_description
FROM p
"""

DIM_DIAGNOSIS_ALL_SQL = """
WITH c AS (
  SELECT icd10_code, max(diagnosis_description) AS diagnosis_description
  FROM diagnoses WHERE icd10_code IS NOT NULL GROUP BY icd10_code
)
SELECT CAST(row_number() OVER (ORDER BY icd10_code) AS BIGINT) AS diagnosis_key, icd10_code, diagnosis_description
FROM c
"""

STAY_MEASURES_SQL = f"""
WITH {STAYS_CTE}
SELECT encounter_id,
       CAST(discharge_date - admit_date AS INTEGER) AS length_of_stay_days,
       1 AS encounter_count,
       CASE WHEN discharge_date IS NOT NULL THEN 1 ELSE 0 END AS discharge_count,
       CASE WHEN discharge_date IS NOT NULL THEN 1 ELSE 0 END AS index_discharge_flag
FROM stays
"""

NEXT_ADMISSION_SQL = f"""
WITH {STAYS_CTE},
dated AS (SELECT * FROM stays WHERE admit_date IS NOT NULL),
seq AS (
  SELECT *,
    lead(encounter_id) OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id) AS next_encounter_id,
    lead(admit_date) OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id) AS next_admit_date
  FROM dated
)
SELECT encounter_id, patient_id, admit_date, discharge_date, next_encounter_id, next_admit_date,
       CAST(next_admit_date - discharge_date AS INTEGER) AS days_to_next
FROM seq
"""

READMISSION_FLAGS_NEXT_SQL = f"""
WITH n AS ({NEXT_ADMISSION_SQL})
SELECT encounter_id, patient_id, discharge_date,
  CASE WHEN discharge_date IS NOT NULL AND next_admit_date > discharge_date
            AND next_admit_date <= discharge_date + 30 THEN 1 ELSE 0 END AS readmission_30d_flag
FROM n
"""

READMISSION_FLAGS_ANY_SQL = f"""
WITH {STAYS_CTE},
dated AS (SELECT * FROM stays WHERE admit_date IS NOT NULL),
f AS (
  SELECT s.encounter_id, s.patient_id, s.discharge_date,
    (SELECT min(o.admit_date) FROM dated o
      WHERE o.patient_id = s.patient_id AND o.admit_date > s.discharge_date
        AND o.admit_date <= s.discharge_date + 30) AS first_readmit_date
  FROM dated s
)
SELECT encounter_id, patient_id, discharge_date, first_readmit_date,
       CASE WHEN first_readmit_date IS NOT NULL THEN 1 ELSE 0 END AS readmission_30d_flag
FROM f
"""

READMISSION_RULE_GAP_SQL = f"""
WITH a AS ({READMISSION_FLAGS_ANY_SQL}), n AS ({READMISSION_FLAGS_NEXT_SQL}), x AS ({NEXT_ADMISSION_SQL})
SELECT a.encounter_id, a.patient_id, a.discharge_date, x.next_admit_date, a.first_readmit_date
FROM a JOIN n USING (encounter_id) JOIN x USING (encounter_id)
WHERE a.readmission_30d_flag = 1 AND n.readmission_30d_flag = 0
"""

PRIMARY_DIAGNOSIS_SQL = f"""
WITH {STAYS_CTE},
p AS (
  SELECT encounter_id, count(*) AS n, max(icd10_code) AS c, max(diagnosis_description) AS d
  FROM (SELECT DISTINCT * FROM diagnoses WHERE is_primary) GROUP BY encounter_id
)
SELECT s.encounter_id, CAST(coalesce(p.n, 0) AS BIGINT) AS primary_rows,
       CASE WHEN p.n = 1 THEN p.c END AS icd10_code,
       CASE WHEN p.n = 1 THEN p.d END AS diagnosis_description
FROM stays s LEFT JOIN p USING (encounter_id)
"""

INPATIENT_STAYS_SQL = f"""
WITH {STAYS_CTE},
dr AS (SELECT DISTINCT * FROM departments),
dep AS (SELECT * FROM dr WHERE department_id IN (SELECT department_id FROM dr GROUP BY 1 HAVING count(*) = 1))
SELECT encounter_id, patient_id, facility_id, department_id, admit_date, discharge_date,
       admission_type, discharge_disposition
FROM stays
WHERE department_id IN (SELECT department_id FROM dep WHERE department_type = 'Inpatient')
"""

CARE_EPISODES_SQL = f"""
WITH {STAYS_CTE},
dated AS (SELECT * FROM stays WHERE admit_date IS NOT NULL),
m AS (
  SELECT *, max(coalesce(discharge_date, DATE '9999-12-31')) OVER (
      PARTITION BY patient_id ORDER BY admit_date, encounter_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_reach
  FROM dated
),
t AS (
  SELECT *, sum(CASE WHEN prev_reach IS NULL OR admit_date > prev_reach THEN 1 ELSE 0 END) OVER (
      PARTITION BY patient_id ORDER BY admit_date, encounter_id ROWS UNBOUNDED PRECEDING) AS ep
  FROM m
)
SELECT arg_min(encounter_id, (admit_date, encounter_id)) AS first_encounter_id, patient_id,
       min(admit_date) AS episode_start,
       CASE WHEN count(*) FILTER (WHERE discharge_date IS NULL) > 0 THEN NULL ELSE max(discharge_date) END
         AS episode_end,
       count(*) AS stays
FROM t GROUP BY patient_id, ep
"""

# Usable dimension rows and the fact under the any-admission rule.
FACT_CTES = f"""
{STAYS_CTE},
dp AS ({DIM_PATIENT_SQL}),
df AS ({DIM_FACILITY_SQL}),
dd AS ({DIM_DEPARTMENT_SQL}),
dx AS ({DIM_DIAGNOSIS_PRIMARY_SQL}),
pr AS (
  SELECT encounter_id, count(*) AS n, max(icd10_code) AS c, max(diagnosis_description) AS d
  FROM (SELECT DISTINCT * FROM diagnoses WHERE is_primary) GROUP BY encounter_id
),
fs AS (
  SELECT s.*, dp.patient_key, dp.birth_date, dp.gender, dp.insurance_type, dp.zip_code,
         df.facility_key, df.facility_name, df.region,
         dd.department_key, dd.department_name, dd.department_type,
         CASE WHEN pr.n = 1 THEN pr.c END AS icd10_code,
         CASE WHEN pr.n = 1 THEN pr.d END AS diagnosis_description
  FROM stays s
  JOIN dp USING (patient_id) JOIN df USING (facility_id) JOIN dd USING (department_id)
  LEFT JOIN pr USING (encounter_id)
),
aged AS (
  SELECT fs.*, dx.diagnosis_key,
    year(admit_date) - year(birth_date)
      - CASE WHEN month(birth_date) * 100 + day(birth_date) > month(admit_date) * 100 + day(admit_date)
             THEN 1 ELSE 0 END AS age
  FROM fs LEFT JOIN dx ON dx.icd10_code = fs.icd10_code
    AND dx.diagnosis_description IS NOT DISTINCT FROM fs.diagnosis_description
),
wide AS (
  SELECT a.*,
    CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 34 THEN '18-34'
         WHEN age BETWEEN 35 AND 49 THEN '35-49' WHEN age BETWEEN 50 AND 64 THEN '50-64'
         WHEN age >= 65 THEN '65+' END AS age_group,
    CAST(discharge_date - admit_date AS INTEGER) AS length_of_stay_days,
    1 AS encounter_count,
    CASE WHEN discharge_date IS NOT NULL THEN 1 ELSE 0 END AS discharge_count,
    CASE WHEN discharge_date IS NOT NULL THEN 1 ELSE 0 END AS index_discharge_flag,
    CASE WHEN discharge_date IS NOT NULL AND EXISTS (
      SELECT 1 FROM fs o WHERE o.patient_id = a.patient_id AND o.admit_date > a.discharge_date
        AND o.admit_date <= a.discharge_date + 30) THEN 1 ELSE 0 END AS readmission_30d_flag
  FROM aged a
)"""

FACT_ENCOUNTER_OUTCOMES_SQL = f"""
WITH {FACT_CTES}
SELECT encounter_id, patient_key,
  CAST(year(admit_date) * 10000 + month(admit_date) * 100 + day(admit_date) AS INTEGER) AS admit_date_key,
  CAST(year(discharge_date) * 10000 + month(discharge_date) * 100 + day(discharge_date) AS INTEGER)
    AS discharge_date_key,
  facility_key, department_key, diagnosis_key, age_group, admit_date, discharge_date, length_of_stay_days,
  encounter_count, discharge_count, index_discharge_flag, readmission_30d_flag,
  readmission_30d_flag AS readmission_count_30d
FROM wide
"""

STAR_VIEW_SQL = f"""
WITH {FACT_CTES}
SELECT encounter_id, admit_date, discharge_date, facility_name, region, department_name, department_type,
  CASE WHEN diagnosis_key IS NOT NULL THEN icd10_code END AS icd10_code,
  CASE WHEN diagnosis_key IS NOT NULL THEN diagnosis_description END AS diagnosis_description, age_group, gender, insurance_type, zip_code, length_of_stay_days,
  discharge_count, readmission_30d_flag
FROM wide
"""

# Data-quality listings -----------------------------------------------------

CHECK_PRIMARY_DIAGNOSIS_SQL = """
WITH s AS (SELECT DISTINCT encounter_id FROM encounters),
d AS (SELECT DISTINCT * FROM diagnoses),
c AS (SELECT encounter_id, count(*) FILTER (WHERE is_primary) AS p, count(*) AS n FROM d GROUP BY 1)
SELECT s.encounter_id, coalesce(c.p, 0) AS primary_rows, coalesce(c.n, 0) AS diagnosis_rows,
  CASE WHEN coalesce(c.p, 0) = 0 THEN 'none' ELSE 'several' END AS problem
FROM s LEFT JOIN c USING (encounter_id) WHERE coalesce(c.p, 0) <> 1
"""

CHECK_ROW_RULES_SQL = """
WITH b AS (SELECT patient_id, max(birth_date) AS born FROM patients GROUP BY 1),
r AS (
  SELECT e.encounter_id, 'discharge_before_admit' AS rule FROM encounters e WHERE e.discharge_date < e.admit_date
  UNION ALL
  SELECT e.encounter_id, 'admit_before_birth' FROM encounters e JOIN b USING (patient_id) WHERE b.born > e.admit_date
  UNION ALL
  SELECT e.encounter_id, 'unaccepted_admission_type' FROM encounters e
  WHERE e.admission_type IS NOT NULL
    AND e.admission_type NOT IN ('Emergency', 'Elective', 'Urgent', 'Newborn', 'Trauma'))
SELECT encounter_id, rule, count(*) AS rows FROM r GROUP BY 1, 2
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'departments.facility_id' AS relation, CAST(facility_id AS VARCHAR) AS missing_value, count(*) AS child_rows
FROM departments WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM facilities
  WHERE facility_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'encounters.patient_id', patient_id, count(*) FROM encounters
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'encounters.facility_id', CAST(facility_id AS VARCHAR), count(*) FROM encounters
WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM facilities WHERE facility_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'encounters.department_id', CAST(department_id AS VARCHAR), count(*) FROM encounters
WHERE department_id IS NOT NULL
  AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'diagnoses.encounter_id', encounter_id, count(*) FROM diagnoses
WHERE encounter_id IS NOT NULL
  AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)
GROUP BY 2
"""


def _unique_branch(table: str, key_sql: str, group_cols: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {key_sql} AS key_value, sum(n) AS row_count, count(*) AS distinct_rows,
  count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {group_cols} HAVING sum(n) > 1"""


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    [
        _unique_branch("facilities", "CAST(facility_id AS VARCHAR)", "facility_id"),
        _unique_branch("departments", "CAST(department_id AS VARCHAR)", "department_id"),
        _unique_branch("patients", "patient_id", "patient_id"),
        _unique_branch("encounters", "encounter_id", "encounter_id"),
        _unique_branch(
            "diagnoses",
            "encounter_id || '#' || CAST(diagnosis_sequence AS VARCHAR)",
            "encounter_id, diagnosis_sequence",
        ),
    ]
)


def _source_counts(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS distinct_keys"""


SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    [
        _source_counts("facilities", "facility_id"),
        _source_counts("departments", "department_id"),
        _source_counts("patients", "patient_id"),
        _source_counts("encounters", "encounter_id"),
        _source_counts("diagnoses", "encounter_id, diagnosis_sequence"),
    ]
)

# Column rules and profiles -----------------------------------------------------
# (table, column, type) of every source column, and the declared widths.
_COLUMNS = (
    ("facilities", "facility_id", "n"), ("facilities", "facility_name", "s"), ("facilities", "region", "s"),
    ("departments", "department_id", "n"), ("departments", "facility_id", "n"),
    ("departments", "department_name", "s"), ("departments", "department_type", "s"),
    ("departments", "bed_count", "n"),
    ("patients", "patient_id", "s"), ("patients", "mrn", "s"), ("patients", "birth_date", "n"),
    ("patients", "gender", "s"), ("patients", "insurance_type", "s"), ("patients", "zip_code", "s"),
    ("encounters", "encounter_id", "s"), ("encounters", "patient_id", "s"), ("encounters", "facility_id", "n"),
    ("encounters", "department_id", "n"), ("encounters", "admit_date", "n"), ("encounters", "discharge_date", "n"),
    ("encounters", "admission_type", "s"), ("encounters", "discharge_disposition", "s"),
    ("diagnoses", "encounter_id", "s"), ("diagnoses", "diagnosis_sequence", "n"), ("diagnoses", "icd10_code", "s"),
    ("diagnoses", "diagnosis_description", "s"), ("diagnoses", "is_primary", "n"),
)
_WIDTHS = {
    "facility_name": 100, "region": 50, "department_name": 100, "department_type": 50, "patient_id": 20,
    "mrn": 20, "gender": 1, "insurance_type": 50, "zip_code": 10, "encounter_id": 20, "admission_type": 20,
    "discharge_disposition": 50, "icd10_code": 10, "diagnosis_description": 200,
}
_ROW_KEY = {
    "facilities": "CAST(facility_id AS VARCHAR)",
    "departments": "CAST(department_id AS VARCHAR)",
    "patients": "patient_id",
    "encounters": "encounter_id",
    "diagnoses": "encounter_id || '#' || CAST(diagnosis_sequence AS VARCHAR)",
}


def _profile_branch(table: str, column: str, kind: str) -> str:
    if kind == "s":
        extra = (f"count(*) FILTER (WHERE regexp_matches({column}, '^\\s*$')) AS empty_count, "
                 f"CAST(min(length({column})) AS INTEGER) AS min_length, "
                 f"CAST(max(length({column})) AS INTEGER) AS max_length")
    else:
        extra = "0 AS empty_count, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count, {extra} "
            f"FROM {table}")


PROFILE_SOURCES_SQL = "\nUNION ALL\n".join(_profile_branch(t, c, k) for t, c, k in _COLUMNS)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_ROW_KEY[t]} AS row_key, count(*) AS null_rows "
    f"FROM {t} WHERE {c} IS NULL GROUP BY 3"
    for t, c, _ in _COLUMNS
    if (t, c) != ("encounters", "discharge_date")
)

CHECK_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(length({c}) AS INTEGER) AS value_length, "
    f"{_WIDTHS[c]} AS width, count(*) AS rows FROM {t} WHERE length({c}) > {_WIDTHS[c]} GROUP BY {c}"
    for t, c, k in _COLUMNS
    if k == "s"
)

_RELATIONS = (
    ("departments", "facility_id", "facilities", "facility_id"),
    ("encounters", "patient_id", "patients", "patient_id"),
    ("encounters", "facility_id", "facilities", "facility_id"),
    ("encounters", "department_id", "departments", "department_id"),
    ("diagnoses", "encounter_id", "encounters", "encounter_id"),
)


def _join_profile(child: str, col: str, parent: str, key: str) -> str:
    return f"""
SELECT '{child}.{col}' AS relation,
  (SELECT count(*) FROM {child}) AS child_rows,
  (SELECT count(*) FROM {child} c WHERE c.{col} IN (SELECT {key} FROM {parent})) AS matched_rows,
  (SELECT count(*) FROM {child} WHERE {col} IS NULL) AS null_rows,
  (SELECT CASE WHEN count({col}) > 0 THEN
      count(*) FILTER (WHERE {col} IN (SELECT {key} FROM {parent})) / count({col}) END FROM {child}) AS match_rate,
  (SELECT count(DISTINCT {key}) FROM {parent}) AS parent_keys,
  (SELECT count(DISTINCT {key}) FROM {parent} WHERE {key} NOT IN (
     SELECT {col} FROM {child} WHERE {col} IS NOT NULL)) AS unused_parent_keys,
  (SELECT max(n) FROM (SELECT {key}, count(*) AS n FROM {parent}
     WHERE {key} IN (SELECT {col} FROM {child}) GROUP BY {key})) AS max_fanout"""


PROFILE_JOINS_SQL = "\nUNION ALL\n".join(_join_profile(*r) for r in _RELATIONS)

_KEYS = {
    "facilities": "facility_id",
    "departments": "department_id",
    "patients": "patient_id",
    "encounters": "encounter_id",
    "diagnoses": "encounter_id, diagnosis_sequence",
}


def _quality_branches() -> list[str]:
    out = []
    for t, c, k in _COLUMNS:
        if (t, c) != ("encounters", "discharge_date"):
            out.append(f"SELECT '{t}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {t}")
        if k == "s" and c in _WIDTHS:
            out.append(f"SELECT '{t}', 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {_WIDTHS[c]}) FROM {t}")
    for t, key in _KEYS.items():
        out.append(
            f"SELECT '{t}', 'unique', '{key.replace(', ', '+')}', "
            f"(SELECT count(*) FROM (SELECT {key} FROM {t} GROUP BY ALL HAVING count(*) > 1))"
        )
    for child, col, parent, key in _RELATIONS:
        out.append(
            f"SELECT '{child}', 'foreign_key', '{col}', count(*) FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
        )
    rules = "SELECT * FROM (" + CHECK_ROW_RULES_SQL + ")"
    for rule in ("discharge_before_admit", "admit_before_birth", "unaccepted_admission_type"):
        out.append(f"SELECT 'encounters', '{rule}', NULL, coalesce(sum(rows), 0) FROM ({rules}) WHERE rule = '{rule}'")
    primary = "SELECT * FROM (" + CHECK_PRIMARY_DIAGNOSIS_SQL + ")"
    out.append(f"SELECT 'encounters', 'no_primary', NULL, count(*) FILTER (WHERE problem = 'none') FROM ({primary})")
    out.append(f"SELECT 'encounters', 'several_primary', NULL, count(*) FILTER (WHERE problem = 'several') FROM ({primary})")
    return out


QUALITY_REPORT_SQL = (
    "SELECT * FROM (\n" + "\nUNION ALL\n".join(_quality_branches())
    + "\n) AS q(table_name, rule, column_name, violation_count)"
)

CARE_EPISODE_READMISSIONS_SQL = f"""
WITH ep AS ({CARE_EPISODES_SQL}),
{STAYS_CTE},
f AS (
  SELECT ep.*, s.facility_id,
    CASE WHEN ep.episode_end IS NOT NULL AND EXISTS (
      SELECT 1 FROM ep o WHERE o.patient_id = ep.patient_id AND o.episode_start > greatest(ep.episode_start, ep.episode_end)
        AND o.episode_start <= greatest(ep.episode_start, ep.episode_end) + 30) THEN 1 ELSE 0 END AS flag
  FROM ep JOIN stays s ON s.encounter_id = ep.first_encounter_id)
SELECT facility_id, count(*) AS episodes, count(episode_end) AS index_episodes, sum(flag) AS readmissions,
  CASE WHEN count(episode_end) > 0 THEN sum(flag) / count(episode_end) END AS readmission_rate
FROM f GROUP BY facility_id
"""

READMISSION_INTERVAL_DISTRIBUTION_SQL = f"""
WITH n AS ({NEXT_ADMISSION_SQL}), {STAYS_CTE}
SELECT s.facility_id,
  CAST(CASE WHEN n.days_to_next < 0 THEN -1 WHEN n.days_to_next > 30 THEN 31 ELSE n.days_to_next END AS INTEGER)
    AS days_bucket,
  count(*) AS stays
FROM n JOIN stays s USING (encounter_id)
WHERE n.days_to_next IS NOT NULL
GROUP BY 1, 2
"""
