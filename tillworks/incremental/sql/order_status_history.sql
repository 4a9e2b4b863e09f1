SELECT id AS order_id, row_number() OVER runs AS version_no, status AS order_status, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER runs AS valid_to, valid_to IS NULL AS is_current, count(*) AS changes
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id) AS step,
           step - row_number() OVER (PARTITION BY id, status ORDER BY changed_at, change_id) AS island
    FROM distinct_changes WHERE id IS NOT NULL
)
GROUP BY id, status, island
WINDOW runs AS (PARTITION BY id ORDER BY min(step))
