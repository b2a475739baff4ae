-- Sorted distinct codes per patient and sliding six-month window of 2010.
WITH events AS (
  SELECT claim_id, patient_id,
         strftime(CASE WHEN regexp_full_match(admission_date, '[0-9]{8}') THEN try_strptime(admission_date, '%Y%m%d')::DATE END, '%Y%m%d') || '000000' AS start_stamp,
         strftime(CASE WHEN regexp_full_match(discharge_date, '[0-9]{8}') THEN try_strptime(discharge_date, '%Y%m%d')::DATE END, '%Y%m%d') || '000000' AS end_stamp,
         'ICD9' AS code_system, substr(raw_code, 1, 3) AS code
  FROM (SELECT *, unnest([admit_code, diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10, procedure_1, procedure_2, procedure_3, procedure_4, procedure_5, procedure_6]) AS raw_code
        FROM (SELECT DISTINCT * FROM inpatient_claims))
  WHERE raw_code IS NOT NULL AND raw_code <> ''
), m AS (
  SELECT patient_id, code, CAST(substr(end_stamp, 5, 2) AS INTEGER) AS month
  FROM events WHERE end_stamp LIKE '2010%'
)
SELECT patient_id, CAST(w AS INTEGER) AS window, list_sort(list(DISTINCT code)) AS items
FROM m, range(1, 8) AS t(w)
WHERE month BETWEEN w AND w + 5
GROUP BY patient_id, w
