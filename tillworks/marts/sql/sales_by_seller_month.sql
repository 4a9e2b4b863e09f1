SELECT seller_id, order_month, seller_state, count(*) AS items_sold, count(DISTINCT order_id) AS total_orders,
       sum(price_and_freight[1]) / 100 AS revenue,
       floor(1000 * count(DISTINCT order_id) FILTER (delivered_on_time) / total_orders + 0.5) / 10 AS on_time_pct,
       rank() OVER (PARTITION BY order_month ORDER BY revenue DESC) AS revenue_rank
FROM sold_items LEFT JOIN seller_states USING (seller_id)
GROUP BY 1, 2, 3
