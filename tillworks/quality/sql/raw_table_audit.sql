SELECT table_name, count(loaded) AS row_count, max(loaded) AS last_load
FROM (SELECT unnest(['raw_orders', 'raw_customers', 'raw_products', 'raw_payments', 'raw_reviews']) AS table_name)
LEFT JOIN load_times USING (table_name)
GROUP BY table_name
