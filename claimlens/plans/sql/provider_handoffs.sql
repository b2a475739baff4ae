-- Every two contacts of a patient compared.
WITH contacts AS (
  SELECT DISTINCT patient_id, attending_npi AS npi, try_strptime(end_date, '%Y%m%d')::DATE AS day
  FROM (SELECT patient_id, attending_npi, end_date FROM inpatient_claims
        UNION ALL SELECT patient_id, attending_npi, end_date FROM outpatient_claims)
  WHERE attending_npi <> '' AND regexp_full_match(end_date, '[0-9]{8}')
)
SELECT a.npi AS from_npi, b.npi AS to_npi, count(DISTINCT a.patient_id) AS n_patients
FROM contacts a JOIN contacts b ON a.patient_id = b.patient_id AND a.npi <> b.npi AND b.day - a.day BETWEEN 1 AND 30
GROUP BY ALL
