-- Rows, late rows (over 180 days) and longest delay per table and service month.
WITH d AS (
  SELECT 'inpatient_claims' AS table_name, (year(CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END) * 100 + month(CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END)) AS service_month,
         date_diff('day', CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay
  FROM (SELECT DISTINCT * FROM inpatient_claims) WHERE CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END IS NOT NULL
  UNION ALL
  SELECT 'outpatient_claims' AS table_name, (year(CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END) * 100 + month(CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END)) AS service_month,
         date_diff('day', CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay
  FROM (SELECT DISTINCT * FROM outpatient_claims) WHERE CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END IS NOT NULL
  UNION ALL
  SELECT 'drug_events' AS table_name, (year(CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END) * 100 + month(CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END)) AS service_month,
         date_diff('day', CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay
  FROM (SELECT DISTINCT * FROM drug_events) WHERE CASE WHEN regexp_full_match(fill_date, '[0-9]{8}') THEN try_strptime(fill_date, '%Y%m%d')::DATE END IS NOT NULL
)
SELECT table_name, CAST(service_month AS INTEGER) AS service_month, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(delay > 180) AS BIGINT) AS n_late, CAST(max(delay) AS INTEGER) AS max_delay
FROM d GROUP BY ALL
