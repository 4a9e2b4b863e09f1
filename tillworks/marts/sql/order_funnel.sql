SELECT order_month, count(*) AS total_orders, count(order_approved_at) AS approved_orders,
       count(order_delivered_carrier_date) AS shipped_orders, count(order_delivered_customer_date) AS arrived_orders,
       count(*) FILTER (order_status IN ('CANCELED', 'UNAVAILABLE')) AS called_off_orders,
       floor(1000 * arrived_orders / total_orders + 0.5) / 10 AS arrived_pct,
       avg(approval_lag_hours) AS avg_approval_hours,
       avg(order_delivered_carrier_date::DATE - order_approved_at::DATE) AS avg_handling_days,
       avg(order_delivered_customer_date::DATE - order_delivered_carrier_date::DATE) AS avg_transit_days
FROM clean_orders(raw_orders := latest_orders)
GROUP BY order_month
