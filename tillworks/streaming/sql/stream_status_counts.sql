SELECT date_trunc('hour', changed_at) AS window_start, status AS order_status, count(*) AS changes,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes,
       max(received_at) AS last_received_at
FROM distinct_changes
GROUP BY 1, 2
