SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, sum(cents) / 100 AS revenue
FROM counted_orders
JOIN (
    SELECT customer_unique_id, min(order_month) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM counted_orders WHERE customer_unique_id <> '' GROUP BY customer_unique_id
) USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
