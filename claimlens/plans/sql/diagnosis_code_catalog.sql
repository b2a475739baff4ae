-- Every filled diagnosis code: category, chapter, slot count, patient count.
WITH claims AS (
  SELECT 'inpatient' AS setting, claim_id, segment, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date, attending_npi,
         diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10
  FROM (SELECT DISTINCT * FROM inpatient_claims)
  UNION ALL
  SELECT 'outpatient' AS setting, claim_id, segment, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date, attending_npi,
         diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10
  FROM (SELECT DISTINCT * FROM outpatient_claims)
), slots AS (
  SELECT patient_id, unnest([diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10]) AS code FROM claims
)
SELECT code, substr(code, 1, 3) AS category, CAST(CASE WHEN substr(code, 1, 3) LIKE 'V%' OR substr(code, 1, 3) LIKE 'E%' THEN 19 WHEN regexp_full_match(substr(code, 1, 3), '[0-9]{3}') THEN CASE WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 1 AND 139 THEN 1 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 140 AND 239 THEN 2 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 240 AND 279 THEN 3 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 280 AND 289 THEN 4 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 290 AND 319 THEN 5 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 320 AND 359 THEN 6 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 360 AND 389 THEN 7 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 390 AND 459 THEN 8 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 460 AND 519 THEN 9 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 520 AND 579 THEN 10 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 580 AND 629 THEN 11 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 630 AND 679 THEN 12 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 680 AND 709 THEN 13 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 710 AND 739 THEN 14 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 740 AND 759 THEN 15 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 760 AND 779 THEN 16 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 780 AND 799 THEN 17 WHEN CAST(substr(code, 1, 3) AS INTEGER) BETWEEN 800 AND 999 THEN 18 END END AS INTEGER) AS chapter,
       CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT patient_id) AS BIGINT) AS n_patients
FROM slots WHERE code IS NOT NULL AND code <> ''
GROUP BY code
