-- Distinct fills with a valid fill date; '' product becomes null.
SELECT patient_id, event_id, try_strptime(fill_date, '%Y%m%d')::DATE AS fill_date,
       nullif(product_id, '') AS product_id, quantity, days_supply, patient_pay_amount, cost, loaded_at
FROM (SELECT DISTINCT * FROM drug_events)
WHERE regexp_full_match(fill_date, '[0-9]{8}') AND try_strptime(fill_date, '%Y%m%d') IS NOT NULL
