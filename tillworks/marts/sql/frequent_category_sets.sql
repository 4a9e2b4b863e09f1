-- Level by level: each frequent set is extended, basket by basket, with the categories that sort after it.
WITH RECURSIVE
contents AS (SELECT DISTINCT order_id, category FROM sold_items WHERE category IS NOT NULL),
totals AS (
    SELECT count(DISTINCT order_id) AS all_baskets, greatest(2, (all_baskets + 999) // 1000) AS needed FROM contents
),
found(order_id, categories, baskets) AS (
    (SELECT order_id, [category], count(*) OVER (PARTITION BY category) FROM contents)
    UNION ALL
    SELECT order_id, categories || [category], count(*) OVER (PARTITION BY categories, category)
    FROM found JOIN contents USING (order_id)
    WHERE category > categories[-1] AND baskets >= (SELECT needed FROM totals)
)
SELECT DISTINCT categories, len(categories)::INT AS set_size, baskets,
       baskets / (SELECT all_baskets FROM totals) AS support
FROM found
WHERE baskets >= (SELECT needed FROM totals)
