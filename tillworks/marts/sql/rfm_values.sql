SELECT customer_unique_id, customer_state, customer_city,
       (SELECT as_of::DATE FROM scoring_time) - max(order_date)::DATE AS recency_days,
       count(DISTINCT order_id) AS frequency_orders,
       sum(cents) / 100 AS monetary_total, avg(cents) / 100 AS monetary_avg,
       min(order_purchase_timestamp) AS first_order_date, max(order_purchase_timestamp) AS last_order_date,
       last_order_date::DATE - first_order_date::DATE AS customer_lifespan_days,
       floor(1000 * count_if(delivered_on_time) / count(*) + 0.5) / 10 AS on_time_delivery_rate,
       avg(delivery_days) AS avg_delivery_days, count(DISTINCT primary_payment_type) AS payment_types_used
FROM counted_orders
GROUP BY 1, 2, 3
