SELECT f[1] AS customer_id, f[2] AS customer_unique_id, f[3] AS customer_zip_code, f[4] AS customer_city,
       f[5] AS customer_state
FROM loaded_records
WHERE dataset = 'customers'
