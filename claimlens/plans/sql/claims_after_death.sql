-- Claim segments and fills with a valid service date after the recorded death.
WITH reg_dates AS (
  SELECT patient_id,
         min(CASE WHEN regexp_full_match(birth_date, '[0-9]{8}') THEN try_strptime(birth_date, '%Y%m%d')::DATE END) AS birth_date,
         min(CASE WHEN regexp_full_match(death_date, '[0-9]{8}') THEN try_strptime(death_date, '%Y%m%d')::DATE END) AS death_date
  FROM beneficiary_summary GROUP BY patient_id
), register AS (
  SELECT patient_id, birth_date, death_date, CAST(death_date IS NOT NULL AS INTEGER) AS ever_died,
         CASE WHEN death_date IS NULL THEN 0 ELSE CASE WHEN (year(death_date) * 100 + month(death_date)) IS NULL THEN NULL WHEN (year(death_date) * 100 + month(death_date)) BETWEEN 200801 AND 201006 THEN ((year(death_date) * 100 + month(death_date)) // 100 - 2008) * 2 + CASE WHEN (year(death_date) * 100 + month(death_date)) % 100 > 6 THEN 1 ELSE 0 END + 1 ELSE 6 END END AS death_period
  FROM reg_dates
), rows_ AS (
  SELECT 'inpatient' AS source, claim_id || '/' || segment AS record_id, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS service_date
  FROM (SELECT DISTINCT * FROM inpatient_claims)
  UNION ALL
  SELECT 'outpatient', claim_id || '/' || segment, patient_id, CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END
  FROM (SELECT DISTINCT * FROM outpatient_claims)
  UNION ALL
  SELECT 'drug', CAST(event_id AS VARCHAR), patient_id, CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END
  FROM (SELECT DISTINCT * FROM drug_events)
)
SELECT source, record_id, x.patient_id, service_date, r.death_date,
       CAST(date_diff('day', r.death_date, service_date) AS INTEGER) AS days_after
FROM rows_ x JOIN register r USING (patient_id)
WHERE r.death_date IS NOT NULL AND service_date > r.death_date
