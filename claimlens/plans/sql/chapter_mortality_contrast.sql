-- Chapter shares of code events, died versus survived.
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
), ch AS (
  SELECT r.ever_died, CASE WHEN e.code LIKE 'V%' OR e.code LIKE 'E%' THEN 19 WHEN regexp_full_match(e.code, '[0-9]{3}') THEN CASE WHEN CAST(e.code AS INTEGER) BETWEEN 1 AND 139 THEN 1 WHEN CAST(e.code AS INTEGER) BETWEEN 140 AND 239 THEN 2 WHEN CAST(e.code AS INTEGER) BETWEEN 240 AND 279 THEN 3 WHEN CAST(e.code AS INTEGER) BETWEEN 280 AND 289 THEN 4 WHEN CAST(e.code AS INTEGER) BETWEEN 290 AND 319 THEN 5 WHEN CAST(e.code AS INTEGER) BETWEEN 320 AND 359 THEN 6 WHEN CAST(e.code AS INTEGER) BETWEEN 360 AND 389 THEN 7 WHEN CAST(e.code AS INTEGER) BETWEEN 390 AND 459 THEN 8 WHEN CAST(e.code AS INTEGER) BETWEEN 460 AND 519 THEN 9 WHEN CAST(e.code AS INTEGER) BETWEEN 520 AND 579 THEN 10 WHEN CAST(e.code AS INTEGER) BETWEEN 580 AND 629 THEN 11 WHEN CAST(e.code AS INTEGER) BETWEEN 630 AND 679 THEN 12 WHEN CAST(e.code AS INTEGER) BETWEEN 680 AND 709 THEN 13 WHEN CAST(e.code AS INTEGER) BETWEEN 710 AND 739 THEN 14 WHEN CAST(e.code AS INTEGER) BETWEEN 740 AND 759 THEN 15 WHEN CAST(e.code AS INTEGER) BETWEEN 760 AND 779 THEN 16 WHEN CAST(e.code AS INTEGER) BETWEEN 780 AND 799 THEN 17 WHEN CAST(e.code AS INTEGER) BETWEEN 800 AND 999 THEN 18 END END AS chapter
  FROM events e JOIN register r USING (patient_id)
), counts AS (
  SELECT ever_died, chapter, count(*) AS n FROM ch WHERE chapter IS NOT NULL GROUP BY ALL
), rates AS (
  SELECT ever_died, chapter, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY ever_died) AS rate FROM counts
)
SELECT CAST(d.chapter AS INTEGER) AS chapter, d.rate AS dead_rate, a.rate AS alive_rate, d.rate - a.rate AS difference
FROM rates d JOIN rates a ON d.chapter = a.chapter AND d.ever_died = 1 AND a.ever_died = 0
