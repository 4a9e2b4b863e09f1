SELECT order_id, customer_unique_id, order_purchase_timestamp, row_number() OVER timeline AS order_no,
       order_date::DATE - (lag(order_date) OVER timeline)::DATE AS days_since_previous,
       sum(cents) OVER timeline / 100 AS spend_to_date, lead(order_id) OVER timeline IS NULL AS is_latest
FROM person_purchases
WINDOW timeline AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
