-- The segment of each of the 125 combinations of scores: the first rule that applies.
SELECT r AS recency_score, f AS frequency_score, m AS monetary_score,
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'CHAMPION'
            WHEN f >= 4 AND m >= 3 THEN 'LOYAL_CUSTOMER'
            WHEN r >= 4 AND f IN (2, 3) THEN 'POTENTIAL_LOYALIST'
            WHEN r >= 4 AND f <= 2 THEN 'RECENT_CUSTOMER'
            WHEN r <= 2 AND f >= 3 THEN 'AT_RISK'
            WHEN r <= 2 AND m >= 4 THEN 'CANNOT_LOSE'
            WHEN r <= 2 AND f <= 2 THEN 'HIBERNATING'
            WHEN r >= 3 AND m <= 2 THEN 'PROMISING'
            ELSE 'NEEDS_ATTENTION' END AS customer_segment
FROM (SELECT (n // 25 + 1)::INT AS r, (n // 5 % 5 + 1)::INT AS f, (n % 5 + 1)::INT AS m FROM range(125) t(n))
