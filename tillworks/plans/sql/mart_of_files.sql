SELECT *
FROM mart_sales_analytics(
    raw_orders := load_orders_full_refresh, raw_customers := loaded_customers, raw_payments := loaded_payments
)
