SELECT from_segment, customer_segment AS to_segment, count(*) AS customers, sum(added) / 100 AS spend_between,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share_of_from
FROM (
    SELECT *, lag(customer_segment, 1, 'NEW') OVER in_time AS from_segment,
           spent - lag(spent, 1, 0) OVER in_time AS added
    FROM snapshot_segments(snapshot_times := migration_times)
    WINDOW in_time AS (PARTITION BY who ORDER BY cut)
)
WHERE cut = (SELECT max(cut) FROM migration_times)
GROUP BY 1, 2
