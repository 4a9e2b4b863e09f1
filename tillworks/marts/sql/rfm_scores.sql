SELECT customer_unique_id, customer_state, customer_city, recency_days, frequency_orders, monetary_total,
       (6 - ntile(5) OVER by_recency)::INT AS recency_score,
       (ntile(5) OVER by_frequency)::INT AS frequency_score,
       (ntile(5) OVER by_spend)::INT AS monetary_score
FROM rfm_values
WINDOW by_recency AS (ORDER BY recency_days, customer_unique_id, customer_state, customer_city),
       by_frequency AS (ORDER BY frequency_orders, customer_unique_id, customer_state, customer_city),
       by_spend AS (ORDER BY monetary_total, customer_unique_id, customer_state, customer_city)
