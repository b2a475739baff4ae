-- Every register patient in periods 1-5 with the died-by-next-half-year label.
WITH dates AS (
  SELECT patient_id,
         min(CASE WHEN regexp_full_match(death_date, '[0-9]{8}') THEN try_strptime(death_date, '%Y%m%d')::DATE END) AS death_date
  FROM beneficiary_summary
  GROUP BY patient_id
), reg AS (
  SELECT patient_id,
         CASE WHEN death_date IS NULL THEN 0
              WHEN year(death_date) * 100 + month(death_date) BETWEEN 200801 AND 201006
              THEN (year(death_date) - 2008) * 2 + CASE WHEN month(death_date) > 6 THEN 1 ELSE 0 END + 1
              ELSE 6 END AS death_period
  FROM dates
)
SELECT patient_id, CAST(p.period AS INTEGER) AS period, CAST(death_period AS INTEGER) AS death_period,
       CAST(CASE WHEN death_period = 0 THEN 0 WHEN p.period + 1 >= death_period THEN 1 ELSE 0 END AS INTEGER) AS died
FROM reg, range(1, 6) AS p(period)
