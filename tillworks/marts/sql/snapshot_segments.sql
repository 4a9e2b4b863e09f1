-- Every customer's segment at each snapshot time, from the orders bought before it.
SELECT *
FROM (
    SELECT cut, [customer_unique_id, customer_state, customer_city] AS who, sum(cents) AS spent,
           cut::DATE - max(order_date)::DATE AS recency_days,
           6 - ntile(5) OVER (PARTITION BY cut ORDER BY recency_days, who) AS recency_score,
           ntile(5) OVER (PARTITION BY cut ORDER BY count(DISTINCT order_id), who) AS frequency_score,
           ntile(5) OVER (PARTITION BY cut ORDER BY spent, who) AS monetary_score
    FROM counted_orders JOIN snapshot_times ON order_purchase_timestamp < cut
    GROUP BY cut, who
) NATURAL JOIN segment_of_scores
