-- Every raw order row with its five times parsed and its status standardised.
SELECT o.*, upper(trim(o.order_status, ' ')) AS status,
       b.moment AS bought, a.moment AS approved, s.moment AS shipped, d.moment AS delivered, e.moment AS due,
       coalesce(d.moment <= e.moment, false) AS punctual
FROM raw_orders o
LEFT JOIN readable_times b ON b.text = o.order_purchase_timestamp
LEFT JOIN readable_times a ON a.text = o.order_approved_at
LEFT JOIN readable_times s ON s.text = o.order_delivered_carrier_date
LEFT JOIN readable_times d ON d.text = o.order_delivered_customer_date
LEFT JOIN readable_times e ON e.text = o.order_estimated_delivery_date
