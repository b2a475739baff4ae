-- Segments and distinct patients per attending NPI and half-year.
WITH claims AS (
  SELECT 'inpatient' AS setting, claim_id, segment, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date, attending_npi,
         diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10
  FROM (SELECT DISTINCT * FROM inpatient_claims)
  UNION ALL
  SELECT 'outpatient' AS setting, claim_id, segment, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date, attending_npi,
         diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10
  FROM (SELECT DISTINCT * FROM outpatient_claims)
), p AS (
  SELECT attending_npi, patient_id, CASE WHEN (year(end_date) * 100 + month(end_date)) IS NULL THEN NULL WHEN (year(end_date) * 100 + month(end_date)) BETWEEN 200801 AND 201006 THEN ((year(end_date) * 100 + month(end_date)) // 100 - 2008) * 2 + CASE WHEN (year(end_date) * 100 + month(end_date)) % 100 > 6 THEN 1 ELSE 0 END + 1 ELSE 6 END AS period
  FROM claims WHERE end_date IS NOT NULL AND attending_npi IS NOT NULL
)
SELECT attending_npi, CAST(period AS INTEGER) AS period, CAST(count(*) AS BIGINT) AS n_claims,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS n_patients
FROM p WHERE period BETWEEN 1 AND 5 GROUP BY ALL
