SELECT order_id, order_status, ifnull(billed, 0) / 100 AS billed_value, order_value AS paid_value,
       (round(order_value * 100)::BIGINT - ifnull(billed, 0)) / 100 AS difference,
       CASE WHEN billed IS NULL THEN 'no_items' WHEN order_value = 0 THEN 'unpaid'
            WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM order_facts
LEFT JOIN (
    SELECT trim(order_id, ' ') AS id, sum(list_sum(price_and_freight)) AS billed FROM distinct_items GROUP BY id
) ON id = order_id
WHERE abs(difference) > 0.05
