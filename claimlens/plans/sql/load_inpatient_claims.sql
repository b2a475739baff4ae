-- Distinct inpatient segments; dates typed (null when invalid); code arrays.
SELECT claim_id, segment, patient_id,
       CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN try_strptime(start_date, '%Y%m%d')::DATE END AS start_date,
       CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date,
       CASE WHEN regexp_full_match(admission_date, '[0-9]{8}') THEN try_strptime(admission_date, '%Y%m%d')::DATE END AS admission_date,
       CASE WHEN regexp_full_match(discharge_date, '[0-9]{8}') THEN try_strptime(discharge_date, '%Y%m%d')::DATE END AS discharge_date,
       attending_npi, operating_npi, other_npi, admit_code,
       [nullif(diagnosis_1, ''), nullif(diagnosis_2, ''), nullif(diagnosis_3, ''), nullif(diagnosis_4, ''),
        nullif(diagnosis_5, ''), nullif(diagnosis_6, ''), nullif(diagnosis_7, ''), nullif(diagnosis_8, ''),
        nullif(diagnosis_9, ''), nullif(diagnosis_10, '')] AS diagnoses,
       [nullif(procedure_1, ''), nullif(procedure_2, ''), nullif(procedure_3, ''),
        nullif(procedure_4, ''), nullif(procedure_5, ''), nullif(procedure_6, '')] AS procedures,
       payment_amount, loaded_at
FROM (SELECT DISTINCT * FROM inpatient_claims)
