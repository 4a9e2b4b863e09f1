-- Customers with their values, scores and segment.
SELECT *, recency_score + frequency_score + monetary_score AS rfm_total_score,
       round(monetary_total * 100)::BIGINT AS cents
FROM rfm_scores NATURAL JOIN segment_of_scores
