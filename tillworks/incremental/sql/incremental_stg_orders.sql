SELECT *, order_id IN (
    SELECT trim(order_id, ' ') FROM raw_orders WHERE _loaded_at::DATE > DATE '2024-06-21' AND order_id IS NOT NULL
    UNION
    SELECT trim(order_id, ' ') FROM raw_payments WHERE _loaded_at::DATE > DATE '2024-06-21' AND order_id IS NOT NULL
    UNION
    SELECT order_id FROM stg_orders
    WHERE customer_id IN (SELECT trim(customer_id, ' ') FROM raw_customers WHERE _loaded_at::DATE > DATE '2024-06-21')
) AS refreshed
FROM stg_orders
