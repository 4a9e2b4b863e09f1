-- The last loaded row of each order. Descending orders put nulls last.
SELECT * FROM raw_orders
QUALIFY row_number() OVER (
    PARTITION BY trim(order_id, ' ')
    ORDER BY _loaded_at DESC, order_id DESC, customer_id DESC, order_status DESC, order_purchase_timestamp DESC,
             order_approved_at DESC, order_delivered_carrier_date DESC, order_delivered_customer_date DESC,
             order_estimated_delivery_date DESC
) = 1
