-- Codes seen in both cohorts: dead share, alive share, difference.
WITH reg_dates AS (
  SELECT patient_id,
         min(CASE WHEN regexp_full_match(birth_date, '[0-9]{8}') THEN try_strptime(birth_date, '%Y%m%d')::DATE END) AS birth_date,
         min(CASE WHEN regexp_full_match(death_date, '[0-9]{8}') THEN try_strptime(death_date, '%Y%m%d')::DATE END) AS death_date
  FROM beneficiary_summary GROUP BY patient_id
), register AS (
  SELECT patient_id, birth_date, death_date, CAST(death_date IS NOT NULL AS INTEGER) AS ever_died,
         CASE WHEN death_date IS NULL THEN 0 ELSE CASE WHEN (year(death_date) * 100 + month(death_date)) IS NULL THEN NULL WHEN (year(death_date) * 100 + month(death_date)) BETWEEN 200801 AND 201006 THEN ((year(death_date) * 100 + month(death_date)) // 100 - 2008) * 2 + CASE WHEN (year(death_date) * 100 + month(death_date)) % 100 > 6 THEN 1 ELSE 0 END + 1 ELSE 6 END END AS death_period
  FROM reg_dates
), events AS (
  SELECT claim_id, patient_id,
         strftime(CASE WHEN regexp_full_match(admission_date, '[0-9]{8}') THEN try_strptime(admission_date, '%Y%m%d')::DATE END, '%Y%m%d') || '000000' AS start_stamp,
         strftime(CASE WHEN regexp_full_match(discharge_date, '[0-9]{8}') THEN try_strptime(discharge_date, '%Y%m%d')::DATE END, '%Y%m%d') || '000000' AS end_stamp,
         'ICD9' AS code_system, substr(raw_code, 1, 3) AS code
  FROM (SELECT *, unnest([admit_code, diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10, procedure_1, procedure_2, procedure_3, procedure_4, procedure_5, procedure_6]) AS raw_code
        FROM (SELECT DISTINCT * FROM inpatient_claims))
  WHERE raw_code IS NOT NULL AND raw_code <> ''
), counts AS (
  SELECT r.ever_died, e.code, count(*) AS n
  FROM events e JOIN register r USING (patient_id) GROUP BY ALL
), rates AS (
  SELECT ever_died, code, n, sum(n) OVER (PARTITION BY ever_died) AS total,
         CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY ever_died) AS rate
  FROM counts
)
SELECT d.code, d.rate AS dead_rate, a.rate AS alive_rate, d.rate - a.rate AS difference
FROM rates d JOIN rates a ON d.code = a.code AND d.ever_died = 1 AND a.ever_died = 0
