SELECT id AS order_id, min(due) AS deadline,
       min(changed_at) FILTER (change_type = 'D' OR status IN ('DELIVERED', 'CANCELED', 'UNAVAILABLE')) AS closed_at,
       closed_at IS NULL AS still_open
FROM distinct_changes
WHERE id IS NOT NULL
GROUP BY id
HAVING deadline < (SELECT max(changed_at) FROM order_changes) AND (closed_at IS NULL OR closed_at > deadline)
