SELECT o.order_id, o.customer_id, o.order_purchase_timestamp,
       CASE WHEN v._loaded_at IS NULL THEN 'none'
            WHEN v._loaded_at <= o.order_purchase_timestamp THEN 'at_purchase'
            ELSE 'first_known' END AS match_type,
       v._loaded_at AS version_loaded_at, trim(v.customer_unique_id, ' ') AS customer_unique_id,
       trim(v.customer_city, ' ') AS customer_city, upper(trim(v.customer_state, ' ')) AS customer_state
FROM (SELECT *, row_number() OVER () AS order_row FROM clean_orders) o
LEFT JOIN customer_versions v ON trim(v.customer_id, ' ') = o.customer_id
QUALIFY row_number() OVER (
    PARTITION BY order_row ORDER BY if(match_type = 'at_purchase', v._loaded_at, NULL) DESC, v._loaded_at
) = 1
