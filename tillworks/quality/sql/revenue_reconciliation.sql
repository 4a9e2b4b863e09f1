SELECT ifnull(COLUMNS(*), 0) / 100
FROM (
    SELECT (SELECT sum(cents) FROM payment_amounts) AS raw_total,
           (SELECT sum(cents) FROM payment_amounts WHERE NOT kept) AS not_kept,
           (SELECT sum(cents) FROM payment_amounts WHERE kept AND id NOT IN (SELECT order_id FROM stg_orders))
               AS without_order,
           (SELECT sum(cents * (n - 1)) FROM (SELECT cents, count(*) AS n FROM staged_cents GROUP BY order_id, cents))
               AS repeat_surplus,
           (SELECT sum(cents) FROM staged_cents) AS staged_total,
           (SELECT sum(cents) FROM (FROM staged_cents EXCEPT ALL FROM counted_orders)) AS not_counted,
           (SELECT sum(round(monetary_total * 100)::BIGINT) FROM rfm_values) AS mart_total
)
