SELECT customer_unique_id, customer_state, customer_city, DATE '2024-06-28' - max(latest)::DATE AS recency_days,
       count(*) AS frequency_orders, sum(cents) / 100 AS monetary_total,
       min(earliest) AS first_order_date, max(latest) AS last_order_date
FROM (
    SELECT customer_unique_id, customer_state, customer_city, order_id, cents,
           min(order_purchase_timestamp) AS earliest, max(order_purchase_timestamp) AS latest
    FROM counted_orders GROUP BY ALL
)
GROUP BY 1, 2, 3
