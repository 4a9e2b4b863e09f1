WITH loads AS (SELECT table_name, loaded::DATE AS load_date, count(*) AS n FROM load_times GROUP BY ALL),
days AS (
    SELECT table_name, load_date FROM loads
    UNION
    SELECT table_name, unnest(generate_series(least(min(load_date), today), today, INTERVAL 1 DAY))::DATE
    FROM (SELECT DISTINCT 'raw_' || dataset AS table_name, DATE '2024-06-28' AS today FROM declared_columns)
    LEFT JOIN loads USING (table_name)
    GROUP BY table_name, today
)
SELECT d.table_name, d.load_date, ifnull(own.n, 0) AS row_count,
       d.load_date - max(earlier.load_date) AS days_since_previous,
       list_avg(list(earlier.n ORDER BY earlier.load_date DESC)[:7]) AS usual_rows,
       CASE WHEN row_count = 0 THEN 'missed' WHEN usual_rows IS NULL THEN 'first'
            WHEN row_count * 1.5 <= usual_rows THEN 'low' WHEN row_count >= usual_rows * 1.5 THEN 'high'
            ELSE 'usual' END AS volume
FROM days d
LEFT JOIN loads own USING (table_name, load_date)
LEFT JOIN loads earlier ON earlier.table_name = d.table_name AND earlier.load_date < d.load_date
GROUP BY 1, 2, 3
