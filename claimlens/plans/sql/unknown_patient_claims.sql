-- Patients in claims or fills with no beneficiary row, with distinct row counts.
WITH known AS (SELECT DISTINCT patient_id FROM beneficiary_summary), rows_ AS (
  SELECT 'inpatient' AS source, patient_id FROM (SELECT DISTINCT * FROM inpatient_claims)
  UNION ALL SELECT 'outpatient', patient_id FROM (SELECT DISTINCT * FROM outpatient_claims)
  UNION ALL SELECT 'drug', patient_id FROM (SELECT DISTINCT * FROM drug_events)
)
SELECT source, patient_id, CAST(count(*) AS BIGINT) AS n_rows
FROM rows_ WHERE patient_id NOT IN (SELECT patient_id FROM known)
GROUP BY ALL
