WITH early_orders AS (FROM raw_orders WHERE _loaded_at <= TIMESTAMP '2024-06-27 06:00:00'),
early_customers AS (FROM raw_customers WHERE _loaded_at <= TIMESTAMP '2024-06-27 06:00:00'),
early_payments AS (FROM raw_payments WHERE _loaded_at <= TIMESTAMP '2024-06-27 06:00:00'),
yesterday AS (SELECT TIMESTAMP '2024-06-27 06:00:00' AS as_of)
SELECT customer_unique_id, customer_state, customer_city, max(was) AS old_segment, max(now) AS new_segment,
       CASE WHEN old_segment IS NULL THEN 'inserted' WHEN new_segment IS NULL THEN 'deleted' ELSE 'updated' END
           AS change_kind
FROM (
    SELECT *, customer_segment AS was, NULL AS now
    FROM rfm_segments(
        raw_orders := early_orders, raw_customers := early_customers, raw_payments := early_payments,
        scoring_time := yesterday
    )
    UNION ALL
    SELECT *, NULL, customer_segment FROM rfm_segments
)
GROUP BY 1, 2, 3
HAVING old_segment IS DISTINCT FROM new_segment
