-- Staged orders with their value in cents.
SELECT *, round(order_value * 100)::BIGINT AS cents FROM stg_orders
