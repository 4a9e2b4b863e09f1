SELECT * EXCLUDE (rfm_total_score, cents) FROM segmented_customers(counted_orders := purchases_at_last_address)
