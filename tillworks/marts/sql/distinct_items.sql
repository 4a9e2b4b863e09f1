-- The items without their repeats, with their amounts in cents: as they are, and with 0 for null.
SELECT DISTINCT * EXCLUDE (_loaded_at),
       list_transform([price, freight_value], lambda value: if(
           abs(value) < 1e12, (round(try_cast(value::VARCHAR AS DECIMAL(38, 22)), 2) * 100)::BIGINT, NULL
       )) AS amounts,
       [ifnull(amounts[1], 0), ifnull(amounts[2], 0)] AS price_and_freight
FROM raw_order_items
