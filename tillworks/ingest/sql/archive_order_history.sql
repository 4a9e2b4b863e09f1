SELECT if(bought < TIMESTAMP '2024-01-01', 'archive', 'current') AS location,
       date_trunc('month', bought)::TIMESTAMP AS order_month, status AS order_status, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_orders, max(_loaded_at) AS last_load
FROM timed_orders
GROUP BY 1, 2, 3
