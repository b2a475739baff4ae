-- Hospital stays from single days: consecutive groups of days that share a claim.
WITH register AS (
  SELECT patient_id,
         min(CASE WHEN regexp_full_match(birth_date, '[0-9]{8}') THEN try_strptime(birth_date, '%Y%m%d')::DATE END) AS birth_date,
         min(CASE WHEN regexp_full_match(death_date, '[0-9]{8}') THEN try_strptime(death_date, '%Y%m%d')::DATE END) AS death_date
  FROM beneficiary_summary GROUP BY patient_id
),
rows AS (
  SELECT DISTINCT patient_id, claim_id, try_strptime(admission_date, '%Y%m%d')::DATE AS a, try_strptime(discharge_date, '%Y%m%d')::DATE AS d
  FROM inpatient_claims
  WHERE regexp_full_match(admission_date, '[0-9]{8}') AND regexp_full_match(discharge_date, '[0-9]{8}')
),
valid AS (SELECT * FROM rows WHERE d >= a),
-- A stay starts on a day that no claim has together with the day before.
starts AS (
  SELECT DISTINCT patient_id, a AS day FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM valid w WHERE w.patient_id = v.patient_id AND w.a < v.a AND w.d >= v.a)
),
stays AS (
  SELECT v.patient_id, s.day AS admission_date, max(v.d) AS discharge_date, count(DISTINCT v.claim_id) AS n_claims
  FROM valid v ASOF JOIN starts s ON v.patient_id = s.patient_id AND v.a >= s.day
  GROUP BY v.patient_id, s.day
),
following AS (
  SELECT s.*, (SELECT min(t.admission_date) FROM stays t WHERE t.patient_id = s.patient_id AND t.admission_date > s.admission_date) AS next_admission_date
  FROM stays s
)
SELECT f.patient_id, admission_date, discharge_date, n_claims, next_admission_date,
       CAST(coalesce(next_admission_date - discharge_date <= 30, false) AS INTEGER) AS readmitted,
       CASE WHEN r.patient_id IS NOT NULL THEN CAST(coalesce(death_date - discharge_date <= 30, false) AS INTEGER) END AS died
FROM following f LEFT JOIN register r ON f.patient_id = r.patient_id
