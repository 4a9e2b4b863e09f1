SELECT *
FROM stg_orders(raw_orders := latest_orders, raw_customers := latest_customers, raw_payments := distinct_payments)
