-- The state of each seller's latest row.
SELECT trim(s.seller_id, ' ') AS seller_id, upper(trim(s.seller_state, ' ')) AS seller_state
FROM raw_sellers s
QUALIFY row_number() OVER (
    PARTITION BY trim(s.seller_id, ' ')
    ORDER BY _loaded_at DESC, s.seller_id DESC, seller_zip_code DESC, seller_city DESC, s.seller_state DESC
) = 1
