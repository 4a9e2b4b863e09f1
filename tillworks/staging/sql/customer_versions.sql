-- One row per customer id and load time.
SELECT * FROM raw_customers
QUALIFY row_number() OVER (
    PARTITION BY trim(customer_id, ' '), _loaded_at
    ORDER BY customer_id DESC, customer_unique_id DESC, customer_zip_code DESC, customer_city DESC, customer_state DESC
) = 1
