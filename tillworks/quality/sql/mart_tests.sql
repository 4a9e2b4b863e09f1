SELECT 'mart_sales_analytics' AS table_name, *
FROM (
    SELECT name AS column_name, 'not_null' AS rule, value AS failing_rows, least(value, 1) AS failing_values
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS([
            'customer_unique_id', 'customer_state', 'recency_days', 'frequency_orders', 'monetary_total',
            'recency_score', 'frequency_score', 'monetary_score', 'rfm_total_score', 'customer_segment',
            'first_order_date', 'last_order_date'
        ])) FROM mart_sales_analytics
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'customer_unique_id', 'unique', count(*), count(DISTINCT person)
    FROM (
        SELECT customer_unique_id AS person FROM mart_sales_analytics
        QUALIFY count(person) OVER (PARTITION BY person) > 1
    )
    UNION ALL
    SELECT 'customer_segment', 'accepted_values', count(*), count(DISTINCT customer_segment)
    FROM mart_sales_analytics WHERE customer_segment NOT IN (SELECT customer_segment FROM segment_of_scores)
)
