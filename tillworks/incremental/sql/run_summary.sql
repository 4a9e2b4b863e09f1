-- The mart per state and segment after one run. The table this_run has its as_of, and the time it takes changes by.
WITH taken AS (FROM order_changes WHERE received_at <= (SELECT taken_by FROM this_run)),
merged AS (SELECT *, version_at AS _loaded_at FROM orders_upsert(order_changes := taken))
SELECT (SELECT as_of FROM this_run) AS run_at, customer_state, customer_segment, count(*) AS customers,
       sum(frequency_orders)::BIGINT AS total_orders, sum(round(monetary_total * 100)::BIGINT) / 100 AS revenue,
       avg(recency_days) AS avg_recency_days
FROM segmented_customers(raw_orders := merged, scoring_time := this_run)
GROUP BY customer_state, customer_segment
