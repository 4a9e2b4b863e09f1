-- The records of the orders files that match their header, with columns found by name.
SELECT file_name,
       nullif(fields[list_position(header, 'order_id')], '') AS order_id,
       nullif(fields[list_position(header, 'order_status')], '') AS order_status,
       nullif(fields[list_position(header, 'order_purchase_timestamp')], '') AS order_purchase_timestamp,
       nullif(fields[list_position(header, 'order_approved_at')], '') AS order_approved_at,
       nullif(fields[list_position(header, 'order_delivered_carrier_date')], '') AS order_delivered_carrier_date,
       nullif(fields[list_position(header, 'order_delivered_customer_date')], '') AS order_delivered_customer_date,
       nullif(fields[list_position(header, 'order_estimated_delivery_date')], '') AS order_estimated_delivery_date
FROM split_records JOIN source_files USING (dataset, file_name)
WHERE dataset = 'orders' AND record_no <> 0 AND len(fields) = len(header)
