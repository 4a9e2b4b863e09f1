SELECT customer_unique_id, customer_state, customer_city,
       recency_score, frequency_score, monetary_score, rfm_total_score, customer_segment
FROM segmented_customers
