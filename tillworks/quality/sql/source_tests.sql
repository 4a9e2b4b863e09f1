SELECT table_name, column_name, 'not_null' AS rule, failing_rows, least(failing_rows, 1) AS failing_values
FROM (
    SELECT 'raw_orders' AS table_name,
           unnest(['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp']) AS column_name,
           count(*) - unnest([
               count(order_id), count(customer_id), count(order_status), count(order_purchase_timestamp)
           ]) AS failing_rows
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', unnest(['customer_id', 'customer_unique_id']),
           count(*) - unnest([count(customer_id), count(customer_unique_id)])
    FROM raw_customers
    UNION ALL
    SELECT 'raw_payments', unnest(['order_id', 'payment_value']),
           count(*) - unnest([count(order_id), count(payment_value)])
    FROM raw_payments
)
