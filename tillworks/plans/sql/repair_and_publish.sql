WITH accounts AS (
    SELECT *, coalesce(trim(customer_unique_id, ' ') <> '' AND trim(customer_state, ' ') <> '', false) AS valid,
           [trim(customer_city, ' '), upper(trim(customer_state, ' '))] AS address,
           first_value(address) OVER (
               PARTITION BY valid, trim(customer_unique_id, ' ')
               ORDER BY _loaded_at DESC, customer_id DESC
           ) AS last_address
    FROM latest_customers WHERE trim(customer_id, ' ') <> ''
), sound_customers AS (
    SELECT * REPLACE (last_address[1] AS customer_city, last_address[2] AS customer_state) FROM accounts WHERE valid
), sound_orders AS (
    SELECT * EXCLUDE (status, bought, approved, shipped, delivered, due, punctual)
    FROM timed_orders(raw_orders := latest_orders)
    WHERE trim(order_id, ' ') <> '' AND bought IS NOT NULL AND status IN (FROM known_statuses)
      AND trim(customer_id, ' ') IN (SELECT trim(customer_id, ' ') FROM sound_customers)
), remaining AS (
    SELECT 'raw_orders' AS table_name, count(*) AS sent, count(*) FILTER (trim(order_id, ' ') <> '') AS keyed,
           (SELECT count(*) FROM latest_orders WHERE trim(order_id, ' ') <> '') AS single,
           (SELECT count(*) FROM sound_orders) AS sound, 0 AS moved
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', count(*), count(*) FILTER (trim(customer_id, ' ') <> ''),
           (SELECT count(*) FROM accounts), (SELECT count(*) FROM sound_customers),
           (SELECT count(*) FROM sound_customers WHERE address IS DISTINCT FROM last_address)
    FROM raw_customers
    UNION ALL
    SELECT 'raw_payments', count(*), count(*) FILTER (trim(order_id, ' ') <> ''),
           (SELECT count(*) FROM distinct_payments WHERE trim(order_id, ' ') <> ''),
           (SELECT count(payment_value) FROM distinct_payments WHERE trim(order_id, ' ') <> ''), 0
    FROM raw_payments
), outcomes AS (
    SELECT table_name, unnest(['no_key', 'superseded', 'invalid', 'readdressed', 'kept']) AS outcome,
           unnest([sent - keyed, keyed - single, single - sound, moved, sound - moved]) AS row_count
    FROM remaining
)
SELECT * FROM outcomes WHERE row_count > 0
UNION ALL
SELECT 'mart_sales_analytics', 'published', count(*)
FROM rfm_values(raw_orders := sound_orders, raw_customers := sound_customers, raw_payments := distinct_payments)
