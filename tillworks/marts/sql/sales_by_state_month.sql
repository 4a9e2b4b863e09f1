SELECT customer_state, order_month, order_year,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
       sum(cents) / 100 AS total_revenue, avg(cents) / 100 AS avg_order_value,
       quantile_cont(cents, 0.5) / 100 AS median_order_value,
       count(*) FILTER (cents >= 50000) AS high_value_orders,
       count(*) FILTER (cents BETWEEN 10000 AND 49999) AS medium_value_orders,
       count(*) FILTER (cents BETWEEN 1 AND 9999) AS low_value_orders,
       floor(1000 * count_if(delivered_on_time) / count(*) + 0.5) / 10 AS on_time_delivery_pct,
       avg(delivery_days) AS avg_delivery_days,
       count(*) FILTER (primary_payment_type = 'credit_card') AS credit_card_orders,
       count(*) FILTER (primary_payment_type = 'boleto') AS boleto_orders
FROM delivered_rows
GROUP BY ALL
