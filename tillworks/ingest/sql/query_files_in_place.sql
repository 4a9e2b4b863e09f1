SELECT date_trunc('month', bought)::TIMESTAMP AS order_month, status AS order_status, count(*) AS records,
       count(DISTINCT nullif(trim(order_id, ' '), '')) AS distinct_orders,
       count(*) FILTER (punctual) AS on_time_records, count(DISTINCT file_name) AS files
FROM timed_orders(raw_orders := landed_orders)
GROUP BY 1, 2
