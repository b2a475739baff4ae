-- Case-control pairs of equal sex and birth year, in id order.
WITH register AS (
  SELECT patient_id,
         min(CASE WHEN regexp_full_match(birth_date, '[0-9]{8}') THEN try_strptime(birth_date, '%Y%m%d')::DATE END) AS birth_date,
         min(CASE WHEN regexp_full_match(death_date, '[0-9]{8}') THEN try_strptime(death_date, '%Y%m%d')::DATE END) AS death_date
  FROM beneficiary_summary GROUP BY patient_id
),
codes AS (
  SELECT patient_id, try_strptime(end_date, '%Y%m%d')::DATE AS day, unnest([diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10]) AS code
  FROM (SELECT patient_id, end_date, COLUMNS('diagnosis_.*') FROM inpatient_claims
        UNION ALL SELECT patient_id, end_date, COLUMNS('diagnosis_.*') FROM outpatient_claims)
  WHERE regexp_full_match(end_date, '[0-9]{8}')
),
patients AS (
  SELECT r.*, s.sex FROM register r
  JOIN (SELECT patient_id, arg_max_null(sex_code, summary_year) AS sex FROM beneficiary_summary GROUP BY patient_id) s USING (patient_id)
  WHERE sex <> '' AND birth_date IS NOT NULL
),
ranked AS (
  SELECT *, year(birth_date) AS born, row_number() OVER (PARTITION BY sex, year(birth_date), death_date IS NULL ORDER BY patient_id) AS place FROM patients
),
pairs AS (
  SELECT a.patient_id AS "case", b.patient_id AS control, a.death_date
  FROM ranked a JOIN ranked b USING (sex, born, place) WHERE a.death_date IS NOT NULL AND b.death_date IS NULL
),
had AS (
  SELECT DISTINCT "case", code[1:3] AS category, patient_id = "case" AS is_case
  FROM pairs JOIN codes ON patient_id IN ("case", control) WHERE code <> '' AND death_date - day BETWEEN 1 AND 180
),
by_pair AS (SELECT "case", category, bool_or(is_case) AS a, bool_or(NOT is_case) AS b FROM had GROUP BY ALL)
SELECT category, count(*) FILTER (a AND b) AS n_both, count(*) FILTER (NOT b) AS n_case_only, count(*) FILTER (NOT a) AS n_control_only,
       CASE WHEN count(*) FILTER (NOT a) > 0 THEN count(*) FILTER (NOT b) / count(*) FILTER (NOT a) END AS odds_ratio
FROM by_pair GROUP BY category
