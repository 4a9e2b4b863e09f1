SELECT * FROM customer_versions QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY trim(customer_id, ' '))
