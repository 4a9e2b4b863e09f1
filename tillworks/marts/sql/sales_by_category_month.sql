SELECT category, order_month, count(*) AS items_sold, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS unique_customers,
       sum(price_and_freight[1]) / 100 AS revenue, sum(price_and_freight[2]) / 100 AS freight
FROM sold_items
GROUP BY ALL
