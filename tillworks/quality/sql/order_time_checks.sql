SELECT date_trunc('month', _loaded_at)::TIMESTAMP AS load_month, column_name,
       count(*) - count(text) AS null_rows, count(*) FILTER (trim(text, ' ') = '') AS blank_rows,
       count(moment) AS parsed_rows, count(text) - blank_rows - parsed_rows AS unreadable_rows,
       count(*) FILTER (moment < predecessor) AS out_of_order_rows, min(moment) AS earliest, max(moment) AS latest
FROM (
    SELECT _loaded_at,
           unnest(['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                   'order_delivered_customer_date', 'order_estimated_delivery_date']) AS column_name,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS text,
           unnest([bought, approved, shipped, delivered, due]) AS moment,
           unnest([NULL, bought, approved, shipped, bought]) AS predecessor
    FROM timed_orders
)
GROUP BY 1, 2
