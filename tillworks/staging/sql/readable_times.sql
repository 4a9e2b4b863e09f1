-- Every text in the order columns that is a valid time, with that time.
SELECT text, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS moment
FROM (
    SELECT DISTINCT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                            order_delivered_customer_date, order_estimated_delivery_date]) AS text
    FROM raw_orders
)
WHERE strftime(moment, '%Y-%m-%d %H:%M:%S') = text AND year(moment) BETWEEN 1 AND 9999
