-- Drug cover counted day by day.
WITH fills AS (
  SELECT DISTINCT patient_id, product_id, try_strptime(fill_date, '%Y%m%d')::DATE AS first, days_supply
  FROM drug_events
  WHERE regexp_full_match(fill_date, '[0-9]{8}') AND product_id <> '' AND days_supply >= 1
),
days AS (
  SELECT DISTINCT patient_id, product_id, unnest(range(first::TIMESTAMP, first + CAST(days_supply AS INTEGER), INTERVAL 1 DAY))::DATE AS day
  FROM fills WHERE first IS NOT NULL
),
counts AS (
  SELECT patient_id, day, count(*) AS n FROM days
  WHERE day BETWEEN DATE '2008-01-01' AND DATE '2010-06-30' GROUP BY patient_id, day
)
SELECT patient_id, CAST((year(day) - 2008) * 2 + CASE WHEN month(day) > 6 THEN 2 ELSE 1 END AS INTEGER) AS period,
       CAST(count(*) AS INTEGER) AS covered_days,
       CAST(count(*) FILTER (n >= 5) AS INTEGER) AS polypharmacy_days,
       CAST(max(n) AS INTEGER) AS max_products
FROM counts GROUP BY ALL
