SELECT place_level, time_level,
       if(place_level = 'all', NULL, customer_state) AS customer_state,
       if(place_level = 'city', customer_city, NULL) AS customer_city,
       CASE time_level WHEN 'year' THEN order_year WHEN 'month' THEN order_month END AS period_start,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
       sum(cents) / 100 AS total_revenue
FROM (
    SELECT *, unnest(['all', 'year', 'month']) AS time_level
    FROM (SELECT *, unnest(['all', 'state', 'city']) AS place_level FROM delivered_rows)
)
GROUP BY 1, 2, 3, 4, 5
