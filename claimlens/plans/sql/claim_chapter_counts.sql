-- Each claim segment's ten diagnosis slots counted by ICD-9 chapter.
WITH claims AS (
  SELECT 'inpatient' AS setting, claim_id, segment, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date, attending_npi,
         diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10
  FROM (SELECT DISTINCT * FROM inpatient_claims)
  UNION ALL
  SELECT 'outpatient' AS setting, claim_id, segment, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date, attending_npi,
         diagnosis_1, diagnosis_2, diagnosis_3, diagnosis_4, diagnosis_5, diagnosis_6, diagnosis_7, diagnosis_8, diagnosis_9, diagnosis_10
  FROM (SELECT DISTINCT * FROM outpatient_claims)
), slots AS (
  SELECT setting, claim_id, segment, unnest([CASE WHEN diagnosis_1 IS NOT NULL AND diagnosis_1 <> '' THEN substr(diagnosis_1, 1, 3) END, CASE WHEN diagnosis_2 IS NOT NULL AND diagnosis_2 <> '' THEN substr(diagnosis_2, 1, 3) END, CASE WHEN diagnosis_3 IS NOT NULL AND diagnosis_3 <> '' THEN substr(diagnosis_3, 1, 3) END, CASE WHEN diagnosis_4 IS NOT NULL AND diagnosis_4 <> '' THEN substr(diagnosis_4, 1, 3) END, CASE WHEN diagnosis_5 IS NOT NULL AND diagnosis_5 <> '' THEN substr(diagnosis_5, 1, 3) END, CASE WHEN diagnosis_6 IS NOT NULL AND diagnosis_6 <> '' THEN substr(diagnosis_6, 1, 3) END, CASE WHEN diagnosis_7 IS NOT NULL AND diagnosis_7 <> '' THEN substr(diagnosis_7, 1, 3) END, CASE WHEN diagnosis_8 IS NOT NULL AND diagnosis_8 <> '' THEN substr(diagnosis_8, 1, 3) END, CASE WHEN diagnosis_9 IS NOT NULL AND diagnosis_9 <> '' THEN substr(diagnosis_9, 1, 3) END, CASE WHEN diagnosis_10 IS NOT NULL AND diagnosis_10 <> '' THEN substr(diagnosis_10, 1, 3) END]) AS category FROM claims
), slot_chapters AS (
  SELECT setting, claim_id, segment, CASE WHEN category LIKE 'V%' OR category LIKE 'E%' THEN 19 WHEN regexp_full_match(category, '[0-9]{3}') THEN CASE WHEN CAST(category AS INTEGER) BETWEEN 1 AND 139 THEN 1 WHEN CAST(category AS INTEGER) BETWEEN 140 AND 239 THEN 2 WHEN CAST(category AS INTEGER) BETWEEN 240 AND 279 THEN 3 WHEN CAST(category AS INTEGER) BETWEEN 280 AND 289 THEN 4 WHEN CAST(category AS INTEGER) BETWEEN 290 AND 319 THEN 5 WHEN CAST(category AS INTEGER) BETWEEN 320 AND 359 THEN 6 WHEN CAST(category AS INTEGER) BETWEEN 360 AND 389 THEN 7 WHEN CAST(category AS INTEGER) BETWEEN 390 AND 459 THEN 8 WHEN CAST(category AS INTEGER) BETWEEN 460 AND 519 THEN 9 WHEN CAST(category AS INTEGER) BETWEEN 520 AND 579 THEN 10 WHEN CAST(category AS INTEGER) BETWEEN 580 AND 629 THEN 11 WHEN CAST(category AS INTEGER) BETWEEN 630 AND 679 THEN 12 WHEN CAST(category AS INTEGER) BETWEEN 680 AND 709 THEN 13 WHEN CAST(category AS INTEGER) BETWEEN 710 AND 739 THEN 14 WHEN CAST(category AS INTEGER) BETWEEN 740 AND 759 THEN 15 WHEN CAST(category AS INTEGER) BETWEEN 760 AND 779 THEN 16 WHEN CAST(category AS INTEGER) BETWEEN 780 AND 799 THEN 17 WHEN CAST(category AS INTEGER) BETWEEN 800 AND 999 THEN 18 END END AS chapter FROM slots
)
SELECT setting, claim_id, segment,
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
FROM slot_chapters GROUP BY setting, claim_id, segment
