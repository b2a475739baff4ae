-- Kaplan-Meier estimate from one row per patient, chapter and month of follow-up.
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
entries AS (
  SELECT patient_id, CASE WHEN code[1] IN ('V', 'E') THEN 19
                WHEN regexp_full_match(code[1:3], '[0-9]{3}') AND code[1:3] <> '000' THEN 1 + len(list_filter(
                  [139, 239, 279, 289, 319, 359, 389, 459, 519, 579, 629, 679, 709, 739, 759, 779, 799], lambda b: b < CAST(code[1:3] AS INTEGER))) END AS chapter, min(year(day) * 12 + month(day)) AS entry
  FROM codes WHERE year(day) BETWEEN 2008 AND 2010 AND code <> '' GROUP BY ALL
),
followed AS (
  SELECT chapter, coalesce(death_date <= DATE '2010-12-31', false) AS died,
         CASE WHEN death_date <= DATE '2010-12-31' THEN year(death_date) * 12 + month(death_date) ELSE 2010 * 12 + 12 END - entry AS months
  FROM entries JOIN register USING (patient_id) WHERE chapter IS NOT NULL
),
at_risk AS (
  SELECT chapter, unnest(range(0, months + 1)) AS month, died, months FROM followed WHERE months >= 0
),
counts AS (
  SELECT chapter, month, count(*) AS n_at_risk, count(*) FILTER (died AND months = month) AS n_deaths FROM at_risk GROUP BY ALL
)
SELECT CAST(c.chapter AS INTEGER) AS chapter, CAST(c.month AS INTEGER) AS month, c.n_at_risk, c.n_deaths,
       (SELECT product(1 - p.n_deaths / p.n_at_risk) FROM counts p WHERE p.chapter = c.chapter AND p.month <= c.month) AS survival
FROM counts c
