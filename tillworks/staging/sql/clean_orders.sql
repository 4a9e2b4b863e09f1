SELECT trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id, status AS order_status,
       bought AS order_purchase_timestamp, approved AS order_approved_at, shipped AS order_delivered_carrier_date,
       delivered AS order_delivered_customer_date, due AS order_estimated_delivery_date,
       bought::DATE::TIMESTAMP AS order_date,
       date_trunc('month', bought)::TIMESTAMP AS order_month,
       date_trunc('year', bought)::TIMESTAMP AS order_year,
       punctual AS delivered_on_time,
       delivered::DATE - bought::DATE AS delivery_days,
       date_sub('hour', date_trunc('hour', bought), date_trunc('hour', approved)) AS approval_lag_hours,
       _loaded_at AS raw_loaded_at
FROM timed_orders o
WHERE trim(o.order_id, ' ') <> '' AND trim(o.customer_id, ' ') <> '' AND trim(o.order_purchase_timestamp, ' ') <> ''
