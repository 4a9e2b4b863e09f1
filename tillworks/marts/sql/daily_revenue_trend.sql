WITH days AS (
    SELECT customer_state, order_date, count(DISTINCT order_id) AS total_orders, sum(cents) AS cents
    FROM delivered_rows WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT d.customer_state, d.order_date, d.total_orders, d.cents / 100 AS revenue,
       sum(e.cents) FILTER (e.order_date > d.order_date - INTERVAL 7 DAY) / 100 AS revenue_7d,
       sum(e.cents) FILTER (e.order_date > d.order_date - INTERVAL 28 DAY) / 100 AS revenue_28d,
       sum(e.cents) FILTER (e.order_date >= date_trunc('month', d.order_date)) / 100 AS revenue_month_to_date
FROM days d
JOIN days e ON e.customer_state IS NOT DISTINCT FROM d.customer_state
           AND e.order_date BETWEEN d.order_date - INTERVAL 31 DAY AND d.order_date
GROUP BY 1, 2, 3, 4
