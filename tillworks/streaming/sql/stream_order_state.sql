SELECT id AS order_id, status AS order_status, punctual AS delivered_on_time,
       min(changed_at) OVER (PARTITION BY id) AS first_changed_at,
       changed_at AS last_changed_at, change_id AS last_change_id
FROM distinct_changes
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1 AND change_type <> 'D'
