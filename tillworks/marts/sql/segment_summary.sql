SELECT customer_segment, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS customer_pct,
       sum(cents) / 100 AS revenue, 100 * sum(cents) / sum(sum(cents)) OVER () AS revenue_pct,
       avg(recency_days) AS avg_recency_days, avg(frequency_orders) AS avg_frequency_orders,
       quantile_cont(cents, 0.5) / 100 AS median_monetary_total
FROM segmented_customers
GROUP BY customer_segment
