-- Distinct summary rows with a valid birth date; dates typed, bad death date null.
SELECT patient_id,
       try_strptime(birth_date, '%Y%m%d')::DATE AS birth_date,
       CASE WHEN regexp_full_match(death_date, '[0-9]{8}') THEN try_strptime(death_date, '%Y%m%d')::DATE END AS death_date,
       sex_code, race_code, esrd_flag, state_code, county_code,
       part_a_months, part_b_months, hmo_months, plan_months,
       cc_alzheimer, cc_heart_failure, cc_kidney, cc_cancer, cc_copd, cc_depression, cc_diabetes,
       cc_ischemic_heart, cc_osteoporosis, cc_arthritis, cc_stroke,
       ip_amount, ip_patient_amount, ip_payer_amount, op_amount, op_patient_amount, op_payer_amount,
       car_amount, car_patient_amount, car_payer_amount, summary_year
FROM (SELECT DISTINCT * FROM beneficiary_summary)
WHERE regexp_full_match(birth_date, '[0-9]{8}') AND try_strptime(birth_date, '%Y%m%d') IS NOT NULL
