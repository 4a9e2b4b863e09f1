SELECT customer_state,
       CASE order_delivered_customer_date <= order_estimated_delivery_date
            WHEN true THEN 'on_time' WHEN false THEN 'late' ELSE 'unknown' END AS outcome,
       count(*) AS total_orders, count(review_score) AS reviewed_orders, avg(review_score) AS avg_score,
       count(*) FILTER (review_score < 3) AS low_scores,
       count(*) FILTER (trim(review_comment_message, ' ') <> '') AS with_comment
FROM order_facts
LEFT JOIN (
    SELECT trim(order_id, ' ') AS id, review_score, review_comment_message
    FROM raw_reviews
    WHERE review_score IN (1, 2, 3, 4, 5)
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY _loaded_at DESC, review_id DESC, order_id DESC, review_score DESC, review_comment_title DESC,
                 review_comment_message DESC
    ) = 1
) ON id = order_id
WHERE order_status = 'DELIVERED'
GROUP BY ALL
