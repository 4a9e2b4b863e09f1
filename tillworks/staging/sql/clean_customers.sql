SELECT customer_id, customer_unique_id, customer_city, upper(customer_state) AS customer_state, customer_zip_code
FROM (SELECT trim(COLUMNS('^customer_.*'), ' ') FROM raw_customers)
WHERE customer_id IS NOT NULL
