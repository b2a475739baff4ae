-- One row per patient: earliest valid birth and death dates, mortality flag,
-- half-year of death (0 = no death, 6 = outside Jan 2008 - Jun 2010).
WITH dates AS (
  SELECT patient_id,
         min(CASE WHEN regexp_full_match(birth_date, '[0-9]{8}') THEN try_strptime(birth_date, '%Y%m%d')::DATE END) AS birth_date,
         min(CASE WHEN regexp_full_match(death_date, '[0-9]{8}') THEN try_strptime(death_date, '%Y%m%d')::DATE END) AS death_date
  FROM beneficiary_summary
  GROUP BY patient_id
)
SELECT patient_id, birth_date, death_date,
       CAST(death_date IS NOT NULL AS INTEGER) AS ever_died,
       CAST(CASE WHEN death_date IS NULL THEN 0
                 WHEN year(death_date) * 100 + month(death_date) BETWEEN 200801 AND 201006
                 THEN (year(death_date) - 2008) * 2 + CASE WHEN month(death_date) > 6 THEN 1 ELSE 0 END + 1
                 ELSE 6 END AS INTEGER) AS death_period
FROM dates
