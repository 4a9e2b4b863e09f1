-- The distinct items of delivered orders, with their category and their amounts in cents.
SELECT o.*, item_no, nullif(trim(i.product_id, ' '), '') AS product_id, nullif(trim(i.seller_id, ' '), '') AS seller_id,
       p.category, amounts, price_and_freight
FROM distinct_items i
JOIN order_facts o ON o.order_id = trim(i.order_id, ' ') AND o.order_status = 'DELIVERED'
LEFT JOIN (
    SELECT trim(product_id, ' ') AS id, nullif(lower(trim(product_category_name, ' ')), '') AS category
    FROM raw_products
    WHERE id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY _loaded_at DESC, product_id DESC, product_category_name DESC
    ) = 1
) p ON p.id = trim(i.product_id, ' ')
