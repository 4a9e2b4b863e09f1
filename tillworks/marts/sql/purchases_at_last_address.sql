SELECT * REPLACE (
    first_value(customer_state) OVER latest AS customer_state, first_value(customer_city) OVER latest AS customer_city
)
FROM person_purchases
WINDOW latest AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp DESC, order_id DESC)
