SELECT customer_state, order_month, count(*) AS order_rows,
       quantile_cont(delivery_days, 0.5) AS p50_days, quantile_cont(delivery_days, 0.9) AS p90_days,
       quantile_cont(delivery_days, 0.99) AS p99_days, quantile_cont(approval_lag_hours, 0.5) AS p50_approval_hours,
       count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS late_rows,
       avg(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)
           FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS avg_days_late
FROM delivered_rows
WHERE delivery_days IS NOT NULL
GROUP BY ALL
