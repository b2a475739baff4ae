-- Claim diagnosis rows with the age in whole years at the claim month.
WITH reg_dates AS (
  SELECT patient_id,
         min(CASE WHEN regexp_full_match(birth_date, '[0-9]{8}') THEN try_strptime(birth_date, '%Y%m%d')::DATE END) AS birth_date,
         min(CASE WHEN regexp_full_match(death_date, '[0-9]{8}') THEN try_strptime(death_date, '%Y%m%d')::DATE END) AS death_date
  FROM beneficiary_summary GROUP BY patient_id
), register AS (
  SELECT patient_id, birth_date, death_date, CAST(death_date IS NOT NULL AS INTEGER) AS ever_died,
         CASE WHEN death_date IS NULL THEN 0 ELSE CASE WHEN (year(death_date) * 100 + month(death_date)) IS NULL THEN NULL WHEN (year(death_date) * 100 + month(death_date)) BETWEEN 200801 AND 201006 THEN ((year(death_date) * 100 + month(death_date)) // 100 - 2008) * 2 + CASE WHEN (year(death_date) * 100 + month(death_date)) % 100 > 6 THEN 1 ELSE 0 END + 1 ELSE 6 END END AS death_period
  FROM reg_dates
), claims AS (
  SELECT 'inpatient' AS setting, claim_id, segment, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date, attending_npi,
         diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10
  FROM (SELECT DISTINCT * FROM inpatient_claims)
  UNION ALL
  SELECT 'outpatient' AS setting, claim_id, segment, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date, attending_npi,
         diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10
  FROM (SELECT DISTINCT * FROM outpatient_claims)
), diag AS (
  SELECT DISTINCT c.setting, c.patient_id, (year(c.end_date) * 100 + month(c.end_date)) AS month,
         c.category_1, c.category_2, c.category_3, c.category_4, c.category_5, c.category_6, c.category_7, c.category_8, c.category_9, c.category_10, r.ever_died, r.birth_date, r.death_period
  FROM (SELECT setting, patient_id, end_date,
         CASE WHEN diagnosis_1 IS NOT NULL AND diagnosis_1 <> '' THEN substr(diagnosis_1, 1, 3) END AS category_1,
         CASE WHEN diagnosis_2 IS NOT NULL AND diagnosis_2 <> '' THEN substr(diagnosis_2, 1, 3) END AS category_2,
         CASE WHEN diagnosis_3 IS NOT NULL AND diagnosis_3 <> '' THEN substr(diagnosis_3, 1, 3) END AS category_3,
         CASE WHEN diagnosis_4 IS NOT NULL AND diagnosis_4 <> '' THEN substr(diagnosis_4, 1, 3) END AS category_4,
         CASE WHEN diagnosis_5 IS NOT NULL AND diagnosis_5 <> '' THEN substr(diagnosis_5, 1, 3) END AS category_5,
         CASE WHEN diagnosis_6 IS NOT NULL AND diagnosis_6 <> '' THEN substr(diagnosis_6, 1, 3) END AS category_6,
         CASE WHEN diagnosis_7 IS NOT NULL AND diagnosis_7 <> '' THEN substr(diagnosis_7, 1, 3) END AS category_7,
         CASE WHEN diagnosis_8 IS NOT NULL AND diagnosis_8 <> '' THEN substr(diagnosis_8, 1, 3) END AS category_8,
         CASE WHEN diagnosis_9 IS NOT NULL AND diagnosis_9 <> '' THEN substr(diagnosis_9, 1, 3) END AS category_9,
         CASE WHEN diagnosis_10 IS NOT NULL AND diagnosis_10 <> '' THEN substr(diagnosis_10, 1, 3) END AS category_10
        FROM claims) c
  JOIN register r USING (patient_id)
), aged AS (
  SELECT *, CAST(CASE WHEN month IS NULL THEN 999 WHEN birth_date IS NULL THEN NULL
                 ELSE floor(((month // 100) * 12 + month % 100 - (year(birth_date) * 12 + month(birth_date))) / 12) END AS INTEGER) AS age
  FROM diag
)
SELECT setting, patient_id, CAST(month AS INTEGER) AS month, age, category_1, category_2, category_3, category_4, category_5, category_6, category_7, category_8, category_9, category_10, ever_died FROM aged
