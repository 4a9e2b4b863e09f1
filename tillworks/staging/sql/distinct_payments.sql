SELECT DISTINCT * EXCLUDE (_loaded_at) FROM raw_payments
