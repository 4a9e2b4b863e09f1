-- Each change once, with its trimmed order id (null if blank) and the status it leaves the order in.
SELECT DISTINCT * REPLACE (if(change_type = 'D', 'DELETED', status) AS status), nullif(trim(order_id, ' '), '') AS id
FROM timed_orders(raw_orders := order_changes)
