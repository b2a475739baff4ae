-- Distinct products, cost and monthly cost per patient and half-year, labelled.
WITH reg_dates AS (
  SELECT patient_id,
         min(CASE WHEN regexp_full_match(birth_date, '[0-9]{8}') THEN try_strptime(birth_date, '%Y%m%d')::DATE END) AS birth_date,
         min(CASE WHEN regexp_full_match(death_date, '[0-9]{8}') THEN try_strptime(death_date, '%Y%m%d')::DATE END) AS death_date
  FROM beneficiary_summary GROUP BY patient_id
), register AS (
  SELECT patient_id, birth_date, death_date, CAST(death_date IS NOT NULL AS INTEGER) AS ever_died,
         CASE WHEN death_date IS NULL THEN 0 ELSE CASE WHEN (year(death_date) * 100 + month(death_date)) IS NULL THEN NULL WHEN (year(death_date) * 100 + month(death_date)) BETWEEN 200801 AND 201006 THEN ((year(death_date) * 100 + month(death_date)) // 100 - 2008) * 2 + CASE WHEN (year(death_date) * 100 + month(death_date)) % 100 > 6 THEN 1 ELSE 0 END + 1 ELSE 6 END END AS death_period
  FROM reg_dates
), fills AS (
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
SELECT d.patient_id, CAST(d.period AS INTEGER) AS period, n_products, cost, monthly_cost,
       CAST(CASE WHEN r.death_period IS NULL THEN NULL WHEN r.death_period = 0 THEN 0
                 WHEN d.period + 1 >= r.death_period THEN 1 ELSE 0 END AS INTEGER) AS died
FROM drugs d LEFT JOIN register r USING (patient_id)
