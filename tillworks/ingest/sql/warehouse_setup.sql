WITH counts(dataset, row_count, filled) AS (
    SELECT 'orders', (SELECT count(*) FROM raw_orders), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_orders)
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM raw_customers), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_customers)
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM raw_products), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_products)
    UNION ALL
    SELECT 'payments', (SELECT count(*) FROM raw_payments), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_payments)
    UNION ALL
    SELECT 'reviews', (SELECT count(*) FROM raw_reviews), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_reviews)
)
SELECT 'raw_' || dataset AS table_name, column_name, ordinal::INT AS ordinal, data_type, row_count,
       row_count - filled[ordinal] AS null_count
FROM counts
JOIN (
    SELECT dataset, column_name, position AS ordinal, if(kind IN ('int', 'double'), kind, 'string') AS data_type
    FROM declared_columns
    UNION SELECT dataset, '_loaded_at', columns + 1, 'timestamp_ntz' FROM declared_columns
    UNION SELECT 'orders', '_source_file', 10, 'string'
) USING (dataset)
