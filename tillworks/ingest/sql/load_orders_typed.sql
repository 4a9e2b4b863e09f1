WITH texts AS (
    SELECT *, list_transform(f[4:8], lambda text: nullif(trim(text, ' '), '')) AS texts
    FROM loaded_records WHERE dataset = 'orders'
),
timed AS (
    SELECT *,
           list_transform(texts, lambda text: CASE
               WHEN regexp_full_match(
                   text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?|\d\d/\d\d/\d{4} \d\d:\d\d:\d\d'
               ) AND NOT regexp_matches(text, '^0000|/0000')
               THEN try_strptime(
                   replace(text, 'T', ' '),
                   ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%m/%d/%Y %H:%M:%S']
               ) END) AS t,
           list_count(t) = list_count(texts) AS readable
    FROM texts
),
bad AS (
    SELECT file_name FROM timed WHERE NOT readable UNION ALL SELECT file_name FROM load_rejects WHERE dataset = 'orders'
)
SELECT f[1] AS order_id, f[2] AS customer_id, f[3] AS order_status, t[1] AS order_purchase_timestamp,
       t[2] AS order_approved_at, t[3] AS order_delivered_carrier_date, t[4] AS order_delivered_customer_date,
       t[5] AS order_estimated_delivery_date, file_name AS _source_file
FROM timed
WHERE readable AND file_name NOT IN (SELECT file_name FROM bad GROUP BY file_name HAVING count(*) > 100)
