SELECT model_name, order_month, 300::DOUBLE AS high_threshold, 50::DOUBLE AS medium_threshold,
       count(*) FILTER (trial_tier = 'HIGH_VALUE') AS high_value_orders,
       count(*) FILTER (trial_tier = 'MEDIUM_VALUE') AS medium_value_orders,
       count(*) FILTER (trial_tier = 'LOW_VALUE') AS low_value_orders
FROM (SELECT *, unnest(['stg_orders', 'sales_by_state_month', 'payment_mix']) AS model_name FROM trial_tiers)
WHERE order_status = 'DELIVERED' AND (cents > 0 OR model_name <> 'payment_mix')
GROUP BY 1, 2
