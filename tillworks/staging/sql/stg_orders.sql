SELECT o.* EXCLUDE (order_delivered_carrier_date, raw_loaded_at), c.* EXCLUDE (customer_id),
       ifnull(total_payment_value, 0) AS order_value, p.* EXCLUDE (order_id, total_payment_value),
       CASE WHEN order_value >= 500 THEN 'HIGH_VALUE' WHEN order_value >= 100 THEN 'MEDIUM_VALUE'
            WHEN order_value > 0 THEN 'LOW_VALUE' ELSE 'ZERO_VALUE' END AS order_value_tier,
       raw_loaded_at
FROM clean_orders o LEFT JOIN clean_customers c USING (customer_id) LEFT JOIN order_payments p USING (order_id)
