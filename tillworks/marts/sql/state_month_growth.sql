SELECT s.customer_state, s.order_month, s.total_revenue,
       s.total_revenue / nullif(m.total_revenue, 0) AS ratio_to_last_month,
       s.total_revenue / nullif(y.total_revenue, 0) AS ratio_to_last_year,
       s.total_revenue / nullif(sum(s.total_revenue) OVER (PARTITION BY s.order_month), 0) AS share_of_month,
       rank() OVER (PARTITION BY s.order_month ORDER BY s.total_revenue DESC) AS state_rank
FROM sales_by_state_month s
LEFT JOIN sales_by_state_month m
  ON m.customer_state IS NOT DISTINCT FROM s.customer_state AND m.order_month = s.order_month - INTERVAL 1 MONTH
LEFT JOIN sales_by_state_month y
  ON y.customer_state IS NOT DISTINCT FROM s.customer_state AND y.order_month = s.order_month - INTERVAL 1 YEAR
WHERE s.order_month IS NOT NULL
