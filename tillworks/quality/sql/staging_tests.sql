SELECT 'stg_orders' AS table_name, *
FROM (
    SELECT name AS column_name, 'not_null' AS rule, value AS failing_rows, least(value, 1) AS failing_values
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS([
            'order_id', 'customer_id', 'customer_unique_id', 'order_status', 'order_value', 'order_value_tier',
            'delivered_on_time', 'order_purchase_timestamp', 'order_date'
        ])) FROM stg_orders
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_id', 'unique', count(*), count(DISTINCT order_id)
    FROM (SELECT order_id FROM stg_orders QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1)
    UNION ALL
    SELECT 'order_status', 'accepted_values', count(*), count(DISTINCT order_status)
    FROM stg_orders WHERE order_status NOT IN (FROM known_statuses)
    UNION ALL
    SELECT 'order_value_tier', 'accepted_values', count(*), count(DISTINCT order_value_tier)
    FROM stg_orders WHERE order_value_tier NOT IN ('HIGH_VALUE', 'MEDIUM_VALUE', 'LOW_VALUE', 'ZERO_VALUE')
    UNION ALL
    SELECT 'order_value', 'not_negative', count(*), count(DISTINCT order_value) FROM stg_orders WHERE order_value < 0
)
