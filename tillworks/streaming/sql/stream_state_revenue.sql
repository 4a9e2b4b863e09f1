SELECT customer_state, order_month, count(*) AS payments, sum(cents) / 100 AS revenue,
       max(cents) / 100 AS largest_payment, max(_loaded_at) AS last_load
FROM payment_amounts LEFT JOIN order_facts o ON o.order_id = id
WHERE kept
GROUP BY ALL
