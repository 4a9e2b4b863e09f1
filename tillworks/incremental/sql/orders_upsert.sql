WITH exported AS (SELECT *, trim(order_id, ' ') AS id, _loaded_at AS version_at FROM latest_orders WHERE id <> ''),
applied AS (
    SELECT c.*, changed_at AS version_at
    FROM (
        FROM distinct_changes WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
    ) c
    ANTI JOIN exported e ON e.id = c.id AND c.changed_at <= e._loaded_at
)
SELECT id AS order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, version_at, change_id
FROM (FROM exported ANTI JOIN applied USING (id) UNION ALL BY NAME FROM applied WHERE change_type <> 'D')
