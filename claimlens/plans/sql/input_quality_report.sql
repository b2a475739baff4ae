-- Failing raw rows per table and check (16 rows, zeros included).
WITH r(table_name, "check", failing_rows) AS (
  SELECT 'beneficiary_summary', 'exact_repeat', (SELECT count(*) FROM beneficiary_summary) - (SELECT count(*) FROM (SELECT DISTINCT * FROM beneficiary_summary))
  UNION ALL SELECT 'beneficiary_summary', 'invalid_birth_date', count_if((CASE WHEN regexp_full_match(birth_date, '[0-9]{8}') THEN try_strptime(birth_date, '%Y%m%d')::DATE END IS NULL)) FROM beneficiary_summary
  UNION ALL SELECT 'beneficiary_summary', 'invalid_death_date', count_if(death_date IS NOT NULL AND (CASE WHEN regexp_full_match(death_date, '[0-9]{8}') THEN try_strptime(death_date, '%Y%m%d')::DATE END IS NULL)) FROM beneficiary_summary
  UNION ALL
  SELECT 'inpatient_claims', 'exact_repeat', (SELECT count(*) FROM inpatient_claims) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inpatient_claims))
  UNION ALL SELECT 'inpatient_claims', 'missing_end_date', count_if((CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END IS NULL)) FROM inpatient_claims
  UNION ALL SELECT 'inpatient_claims', 'blank_diagnosis', count_if(coalesce(diagnosis_1 = '' OR diagnosis_2 = '' OR diagnosis_3 = '' OR diagnosis_4 = '' OR diagnosis_5 = '' OR diagnosis_6 = '' OR diagnosis_7 = '' OR diagnosis_8 = '' OR diagnosis_9 = '' OR diagnosis_10 = '', false)) FROM inpatient_claims
  UNION ALL SELECT 'inpatient_claims', 'unknown_patient', count_if(patient_id NOT IN (SELECT patient_id FROM beneficiary_summary)) FROM inpatient_claims
  UNION ALL
  SELECT 'outpatient_claims', 'exact_repeat', (SELECT count(*) FROM outpatient_claims) - (SELECT count(*) FROM (SELECT DISTINCT * FROM outpatient_claims))
  UNION ALL SELECT 'outpatient_claims', 'missing_end_date', count_if((CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END IS NULL)) FROM outpatient_claims
  UNION ALL SELECT 'outpatient_claims', 'blank_diagnosis', count_if(coalesce(diagnosis_1 = '' OR diagnosis_2 = '' OR diagnosis_3 = '' OR diagnosis_4 = '' OR diagnosis_5 = '' OR diagnosis_6 = '' OR diagnosis_7 = '' OR diagnosis_8 = '' OR diagnosis_9 = '' OR diagnosis_10 = '', false)) FROM outpatient_claims
  UNION ALL SELECT 'outpatient_claims', 'unknown_patient', count_if(patient_id NOT IN (SELECT patient_id FROM beneficiary_summary)) FROM outpatient_claims
  UNION ALL SELECT 'drug_events', 'exact_repeat', (SELECT count(*) FROM drug_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM drug_events))
  UNION ALL SELECT 'drug_events', 'invalid_fill_date', count_if((CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END IS NULL)) FROM drug_events
  UNION ALL SELECT 'drug_events', 'missing_product', count_if(product_id IS NULL OR product_id = '') FROM drug_events
  UNION ALL SELECT 'drug_events', 'missing_cost', count_if(cost IS NULL) FROM drug_events
  UNION ALL SELECT 'drug_events', 'unknown_patient', count_if(patient_id NOT IN (SELECT patient_id FROM beneficiary_summary)) FROM drug_events
)
SELECT table_name, "check", CAST(failing_rows AS BIGINT) AS failing_rows FROM r
