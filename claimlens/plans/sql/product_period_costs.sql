-- Fills, distinct patients and total cost per product and half-year.
WITH fills AS (
  SELECT patient_id, event_id, product_id, cost, CASE WHEN (year(CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END) * 100 + month(CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END)) IS NULL THEN NULL WHEN (year(CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END) * 100 + month(CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END)) BETWEEN 200801 AND 201006 THEN ((year(CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END) * 100 + month(CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END)) // 100 - 2008) * 2 + CASE WHEN (year(CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END) * 100 + month(CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END)) % 100 > 6 THEN 1 ELSE 0 END + 1 ELSE 6 END AS period
  FROM (SELECT DISTINCT * FROM drug_events)
  WHERE CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END IS NOT NULL
), drugs AS (
  SELECT patient_id, period,
         CAST(count(DISTINCT CASE WHEN product_id <> '' THEN product_id END) AS BIGINT) AS n_products,
         CAST(sum(cost) AS DECIMAL(22, 2)) AS cost,
         CAST(sum(cost) AS DOUBLE) / 6 AS monthly_cost
  FROM fills WHERE period BETWEEN 1 AND 5 GROUP BY patient_id, period
)
SELECT product_id, CAST(period AS INTEGER) AS period, CAST(count(*) AS BIGINT) AS n_fills,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS n_patients, CAST(sum(cost) AS DECIMAL(22, 2)) AS total_cost
FROM fills WHERE period BETWEEN 1 AND 5 AND product_id IS NOT NULL AND product_id <> ''
GROUP BY ALL
