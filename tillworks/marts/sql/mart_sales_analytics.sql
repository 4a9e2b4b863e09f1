SELECT v.customer_unique_id, v.customer_state, v.customer_city, v.recency_days, v.frequency_orders, v.monetary_total,
       monetary_avg, recency_score, frequency_score, monetary_score, rfm_total_score, customer_segment,
       first_order_date, last_order_date, customer_lifespan_days, on_time_delivery_rate, avg_delivery_days,
       payment_types_used, this_month.* EXCLUDE (state)
FROM rfm_values v
JOIN rfm_segments g
  ON [v.customer_unique_id, v.customer_state, v.customer_city]
     IS NOT DISTINCT FROM [g.customer_unique_id, g.customer_state, g.customer_city]
LEFT JOIN (
    SELECT customer_state, total_orders, total_revenue, on_time_delivery_pct
    FROM sales_by_state_month WHERE order_month = (SELECT date_trunc('month', as_of) FROM scoring_time)
) this_month(state, state_orders_this_month, state_revenue_this_month, state_on_time_pct) ON state = v.customer_state
