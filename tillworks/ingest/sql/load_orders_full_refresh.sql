SELECT f[1] AS order_id, f[2] AS customer_id, f[3] AS order_status, f[4] AS order_purchase_timestamp,
       f[5] AS order_approved_at, f[6] AS order_delivered_carrier_date, f[7] AS order_delivered_customer_date,
       f[8] AS order_estimated_delivery_date, _loaded_at, file_name AS _source_file
FROM loaded_records
WHERE dataset = 'orders'
