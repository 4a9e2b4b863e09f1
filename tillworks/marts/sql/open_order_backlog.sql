WITH spans AS (
    SELECT customer_state, order_date::DATE AS opens, order_delivered_customer_date::DATE AS arrives
    FROM order_facts
    WHERE order_date IS NOT NULL AND ifnull(order_status, '') NOT IN ('CANCELED', 'UNAVAILABLE')
)
SELECT customer_state, backlog_date, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
       (sum(sum(step)) OVER (PARTITION BY customer_state ORDER BY backlog_date))::BIGINT AS open_at_end
FROM (
    SELECT customer_state, opens AS backlog_date, 1 AS step FROM spans
    UNION ALL
    SELECT customer_state, greatest(opens, arrives), -1 FROM spans WHERE arrives IS NOT NULL
)
GROUP BY 1, 2
