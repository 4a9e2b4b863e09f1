SELECT table_name, column_name, 'unique' AS rule, ifnull(sum(copies), 0)::BIGINT AS failing_rows,
       count(copies) AS failing_values
FROM (
    VALUES ('raw_payments', 'order_id+payment_sequential'), ('raw_order_items', 'order_id+item_no'),
           ('raw_reviews', 'review_id+order_id')
) grains(table_name, column_name)
LEFT JOIN (
    SELECT 'raw_payments', nullif(count(*), 1) FROM raw_payments GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'raw_order_items', nullif(count(*), 1) FROM raw_order_items GROUP BY order_id, item_no
    UNION ALL
    SELECT 'raw_reviews', nullif(count(*), 1) FROM raw_reviews GROUP BY review_id, order_id
) repeats(table_name, copies) USING (table_name)
GROUP BY table_name, column_name
