-- Labelled half-year chapter counts per patient from inpatient claims.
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
), rows_ AS (
  SELECT row_number() OVER () AS rid, *, CASE WHEN month IS NULL THEN NULL WHEN month BETWEEN 200801 AND 201006 THEN (month // 100 - 2008) * 2 + CASE WHEN month % 100 > 6 THEN 1 ELSE 0 END + 1 ELSE 6 END AS period
  FROM aged WHERE setting = 'inpatient'
), slots AS (
  SELECT rid, unnest([category_1, category_2, category_3, category_4, category_5, category_6, category_7, category_8, category_9, category_10]) AS category FROM rows_
), slot_chapters AS (
  SELECT rid, CASE WHEN category LIKE 'V%' OR category LIKE 'E%' THEN 19 WHEN regexp_full_match(category, '[0-9]{3}') THEN CASE WHEN CAST(category AS INTEGER) BETWEEN 1 AND 139 THEN 1 WHEN CAST(category AS INTEGER) BETWEEN 140 AND 239 THEN 2 WHEN CAST(category AS INTEGER) BETWEEN 240 AND 279 THEN 3 WHEN CAST(category AS INTEGER) BETWEEN 280 AND 289 THEN 4 WHEN CAST(category AS INTEGER) BETWEEN 290 AND 319 THEN 5 WHEN CAST(category AS INTEGER) BETWEEN 320 AND 359 THEN 6 WHEN CAST(category AS INTEGER) BETWEEN 360 AND 389 THEN 7 WHEN CAST(category AS INTEGER) BETWEEN 390 AND 459 THEN 8 WHEN CAST(category AS INTEGER) BETWEEN 460 AND 519 THEN 9 WHEN CAST(category AS INTEGER) BETWEEN 520 AND 579 THEN 10 WHEN CAST(category AS INTEGER) BETWEEN 580 AND 629 THEN 11 WHEN CAST(category AS INTEGER) BETWEEN 630 AND 679 THEN 12 WHEN CAST(category AS INTEGER) BETWEEN 680 AND 709 THEN 13 WHEN CAST(category AS INTEGER) BETWEEN 710 AND 739 THEN 14 WHEN CAST(category AS INTEGER) BETWEEN 740 AND 759 THEN 15 WHEN CAST(category AS INTEGER) BETWEEN 760 AND 779 THEN 16 WHEN CAST(category AS INTEGER) BETWEEN 780 AND 799 THEN 17 WHEN CAST(category AS INTEGER) BETWEEN 800 AND 999 THEN 18 END END AS chapter FROM slots
), row_counts AS (
  SELECT rid,
       CAST(count(*) FILTER (WHERE chapter = 1) AS BIGINT) AS chapter_1,
       CAST(count(*) FILTER (WHERE chapter = 2) AS BIGINT) AS chapter_2,
       CAST(count(*) FILTER (WHERE chapter = 3) AS BIGINT) AS chapter_3,
       CAST(count(*) FILTER (WHERE chapter = 4) AS BIGINT) AS chapter_4,
       CAST(count(*) FILTER (WHERE chapter = 5) AS BIGINT) AS chapter_5,
       CAST(count(*) FILTER (WHERE chapter = 6) AS BIGINT) AS chapter_6,
       CAST(count(*) FILTER (WHERE chapter = 7) AS BIGINT) AS chapter_7,
       CAST(count(*) FILTER (WHERE chapter = 8) AS BIGINT) AS chapter_8,
       CAST(count(*) FILTER (WHERE chapter = 9) AS BIGINT) AS chapter_9,
       CAST(count(*) FILTER (WHERE chapter = 10) AS BIGINT) AS chapter_10,
       CAST(count(*) FILTER (WHERE chapter = 11) AS BIGINT) AS chapter_11,
       CAST(count(*) FILTER (WHERE chapter = 12) AS BIGINT) AS chapter_12,
       CAST(count(*) FILTER (WHERE chapter = 13) AS BIGINT) AS chapter_13,
       CAST(count(*) FILTER (WHERE chapter = 14) AS BIGINT) AS chapter_14,
       CAST(count(*) FILTER (WHERE chapter = 15) AS BIGINT) AS chapter_15,
       CAST(count(*) FILTER (WHERE chapter = 16) AS BIGINT) AS chapter_16,
       CAST(count(*) FILTER (WHERE chapter = 17) AS BIGINT) AS chapter_17,
       CAST(count(*) FILTER (WHERE chapter = 18) AS BIGINT) AS chapter_18,
       CAST(count(*) FILTER (WHERE chapter = 19) AS BIGINT) AS chapter_19,
       CAST(count(*) FILTER (WHERE chapter BETWEEN 1 AND 18) AS BIGINT) AS total_codes
  FROM slot_chapters GROUP BY rid
)
SELECT patient_id, CAST(period AS INTEGER) AS period, max(age) AS age, CAST(sum(chapter_1) AS BIGINT) AS chapter_1, CAST(sum(chapter_2) AS BIGINT) AS chapter_2, CAST(sum(chapter_3) AS BIGINT) AS chapter_3, CAST(sum(chapter_4) AS BIGINT) AS chapter_4, CAST(sum(chapter_5) AS BIGINT) AS chapter_5, CAST(sum(chapter_6) AS BIGINT) AS chapter_6, CAST(sum(chapter_7) AS BIGINT) AS chapter_7, CAST(sum(chapter_8) AS BIGINT) AS chapter_8, CAST(sum(chapter_9) AS BIGINT) AS chapter_9, CAST(sum(chapter_10) AS BIGINT) AS chapter_10, CAST(sum(chapter_11) AS BIGINT) AS chapter_11, CAST(sum(chapter_12) AS BIGINT) AS chapter_12, CAST(sum(chapter_13) AS BIGINT) AS chapter_13, CAST(sum(chapter_14) AS BIGINT) AS chapter_14, CAST(sum(chapter_15) AS BIGINT) AS chapter_15, CAST(sum(chapter_16) AS BIGINT) AS chapter_16, CAST(sum(chapter_17) AS BIGINT) AS chapter_17, CAST(sum(chapter_18) AS BIGINT) AS chapter_18, CAST(sum(chapter_19) AS BIGINT) AS chapter_19,
       CAST(sum(total_codes) AS BIGINT) AS total_codes,
       CAST(CASE WHEN max(death_period) = 0 THEN 0 WHEN period + 1 >= max(death_period) THEN 1 ELSE 0 END AS INTEGER) AS died
FROM rows_ JOIN row_counts USING (rid)
WHERE period BETWEEN 1 AND 5
GROUP BY patient_id, period
