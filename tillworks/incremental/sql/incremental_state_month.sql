WITH early_orders AS (FROM raw_orders WHERE _loaded_at::DATE <= DATE '2024-06-21'),
early_customers AS (FROM raw_customers WHERE _loaded_at::DATE <= DATE '2024-06-21'),
early_payments AS (FROM raw_payments WHERE _loaded_at::DATE <= DATE '2024-06-21')
SELECT ifnull(a.customer_state, b.customer_state) AS customer_state,
       ifnull(a.order_month, b.order_month) AS order_month,
       a.total_orders AS old_orders, a.total_revenue AS old_revenue,
       b.total_orders AS new_orders, b.total_revenue AS new_revenue,
       CASE WHEN old_orders IS NULL THEN 'inserted' WHEN new_orders IS NULL THEN 'deleted'
            WHEN old_orders = new_orders AND old_revenue = new_revenue THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM sales_by_state_month(
    raw_orders := early_orders, raw_customers := early_customers, raw_payments := early_payments
) a
FULL JOIN sales_by_state_month b
  ON a.customer_state IS NOT DISTINCT FROM b.customer_state AND a.order_month IS NOT DISTINCT FROM b.order_month
