SELECT id AS order_id, sum(cents) / 100 AS total_payment_value, max(payment_installments) AS max_installments,
       count(DISTINCT payment_type) AS payment_methods_used,
       max(payment_type) FILTER (WHERE size_rank = 1) AS primary_payment_type
FROM (SELECT *, rank() OVER (PARTITION BY order_id ORDER BY cents DESC) AS size_rank FROM payment_amounts WHERE kept)
GROUP BY id
