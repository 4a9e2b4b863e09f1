WITH children(child_table, key_column, parent_table, id) AS (
    SELECT 'raw_orders', 'customer_id', 'raw_customers', list(customer_id) FROM raw_orders
    UNION ALL SELECT 'raw_payments', 'order_id', 'raw_orders', list(order_id) FROM raw_payments
    UNION ALL SELECT 'raw_reviews', 'order_id', 'raw_orders', list(order_id) FROM raw_reviews
    UNION ALL SELECT 'raw_order_items', 'order_id', 'raw_orders', list(order_id) FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'product_id', 'raw_products', list(product_id) FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'seller_id', 'raw_sellers', list(seller_id) FROM raw_order_items
),
parents(parent_table, parent_key) AS (
    SELECT 'raw_customers', trim(customer_id, ' ') FROM raw_customers
    UNION SELECT 'raw_orders', trim(order_id, ' ') FROM raw_orders
    UNION SELECT 'raw_products', trim(product_id, ' ') FROM raw_products
    UNION SELECT 'raw_sellers', trim(seller_id, ' ') FROM raw_sellers
)
SELECT child_table, key_column, c.parent_table, count(key) AS child_rows, count(*) FILTER (key = '') AS keyless_rows,
       count(*) FILTER (key <> '' AND parent_key IS NULL) AS orphan_rows,
       count(DISTINCT key) FILTER (key <> '' AND parent_key IS NULL) AS orphan_values
FROM children c
LEFT JOIN (
    SELECT child_table, key_column, ifnull(trim(one_id, ' '), '') AS key
    FROM (SELECT *, unnest(id) AS one_id FROM children)
) USING (child_table, key_column)
LEFT JOIN parents p ON p.parent_table = c.parent_table AND parent_key = key
GROUP BY ALL
