SELECT table_name, trim(id, ' ') AS key_value, count(*) AS row_count, count(DISTINCT version) AS versions,
       min(_loaded_at) AS first_load, max(_loaded_at) AS last_load
FROM (
    SELECT 'raw_orders' AS table_name, order_id AS id, _loaded_at,
           json_array(*COLUMNS(* EXCLUDE (order_id, _loaded_at, _source_file))) AS version
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', customer_id, _loaded_at, json_array(*COLUMNS(* EXCLUDE (customer_id, _loaded_at)))
    FROM raw_customers
    UNION ALL
    SELECT 'raw_products', product_id, _loaded_at, json_array(*COLUMNS(* EXCLUDE (product_id, _loaded_at)))
    FROM raw_products
    UNION ALL
    SELECT 'raw_reviews', review_id, _loaded_at, json_array(*COLUMNS(* EXCLUDE (review_id, _loaded_at)))
    FROM raw_reviews
)
WHERE key_value <> ''
GROUP BY ALL
HAVING count(*) > 1
