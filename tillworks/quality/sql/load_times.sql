-- The load time of every row of the five raw tables.
SELECT 'raw_orders' AS table_name, _loaded_at AS loaded FROM raw_orders
UNION ALL SELECT 'raw_customers', _loaded_at FROM raw_customers
UNION ALL SELECT 'raw_products', _loaded_at FROM raw_products
UNION ALL SELECT 'raw_payments', _loaded_at FROM raw_payments
UNION ALL SELECT 'raw_reviews', _loaded_at FROM raw_reviews
