-- Categories that patients first get one to five months after another one.
WITH claims AS (
  SELECT 'inpatient' AS setting, claim_id, segment, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date, attending_npi,
         diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10
  FROM (SELECT DISTINCT * FROM inpatient_claims)
  UNION ALL
  SELECT 'outpatient' AS setting, claim_id, segment, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date, attending_npi,
         diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10
  FROM (SELECT DISTINCT * FROM outpatient_claims)
), slots AS (
  SELECT patient_id, year(end_date) * 12 + month(end_date) AS month, unnest([diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10]) AS code FROM claims
)
, firsts AS (
  SELECT patient_id, substr(code, 1, 3) AS category, min(month) AS month
  FROM slots WHERE code <> '' AND month IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT a.category AS earlier, b.category AS later, count(*) AS n_patients
  FROM firsts a JOIN firsts b ON a.patient_id = b.patient_id AND b.month - a.month BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT earlier, later, n_patients, n_earlier, n_patients / n_earlier AS confidence
FROM pairs JOIN (SELECT category AS earlier, count(*) AS n_earlier FROM firsts GROUP BY ALL) USING (earlier)
