SELECT cut::DATE AS snapshot_date, customer_segment, count(*) AS customers, sum(spent) / 100 AS revenue,
       avg(recency_days) AS avg_recency_days
FROM snapshot_segments
GROUP BY ALL
