SELECT order_month, order_value_tier, primary_payment_type, count(*) AS order_rows, sum(cents) / 100 AS revenue,
       sum(cents) / sum(sum(cents)) OVER (PARTITION BY order_month, order_value_tier) AS revenue_share,
       avg(max_installments) AS avg_installments, count(*) FILTER (max_installments > 1) AS installment_rows,
       count(*) FILTER (payment_methods_used > 1) AS mixed_method_rows
FROM delivered_rows
WHERE cents > 0
GROUP BY 1, 2, 3
