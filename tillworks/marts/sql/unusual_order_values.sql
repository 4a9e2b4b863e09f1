SELECT order_id, customer_state, primary_payment_type, order_value, fence / 100 AS upper_fence, peer_orders
FROM (
    SELECT *, 4 * quantile_cont(cents, 0.75) OVER peers - 3 * quantile_cont(cents, 0.25) OVER peers AS fence,
           count(*) OVER peers AS peer_orders
    FROM staged_cents(stg_orders := order_facts)
    WHERE cents > 0
    WINDOW peers AS (PARTITION BY customer_state, primary_payment_type)
)
WHERE cents > fence
