-- Staging itself rules out failures of the tests that are not listed.
SELECT order_id, customer_id, customer_unique_id, order_status, order_purchase_timestamp, order_value, raw_loaded_at,
       concat_ws(',',
           if(customer_unique_id IS NULL, 'customer_unique_id:not_null', NULL),
           if(order_date IS NULL, 'order_date:not_null', NULL),
           if(count(*) OVER (PARTITION BY order_id) > 1, 'order_id:unique', NULL),
           if(order_purchase_timestamp IS NULL, 'order_purchase_timestamp:not_null', NULL),
           if(unknown_status, 'order_status:accepted_values', NULL),
           if(order_status IS NULL, 'order_status:not_null', NULL)
       ) AS failed_rules
FROM (SELECT *, order_status NOT IN (FROM known_statuses) AS unknown_status FROM stg_orders)
QUALIFY failed_rules <> ''
