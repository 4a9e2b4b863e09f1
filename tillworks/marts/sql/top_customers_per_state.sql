SELECT customer_state, customer_segment,
       (row_number() OVER (
           PARTITION BY customer_state, customer_segment ORDER BY cents DESC, customer_unique_id, customer_city
       ))::INT AS spend_rank,
       customer_unique_id, customer_city, monetary_total, recency_days
FROM segmented_customers
WHERE customer_unique_id <> ''
QUALIFY spend_rank <= 10
