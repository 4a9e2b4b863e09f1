SELECT customer_unique_id, spent / 100 AS revenue, row_number() OVER by_spend AS spend_rank,
       sum(spent) OVER by_spend / sum(spent) OVER () AS cumulative_share
FROM (SELECT customer_unique_id, sum(cents) AS spent FROM counted_orders WHERE customer_unique_id <> '' GROUP BY 1)
WINDOW by_spend AS (ORDER BY spent DESC, customer_unique_id)
