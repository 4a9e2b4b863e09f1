SELECT change_id, c.id AS order_id, changed_at AS created_at, count(cents) AS payments,
       ifnull(sum(cents), 0) / 100 AS paid_value, min(_loaded_at) AS first_paid_at
FROM distinct_changes c
LEFT JOIN (FROM payment_amounts WHERE kept) p
  ON p.id = c.id AND _loaded_at BETWEEN changed_at AND changed_at + INTERVAL 72 HOUR
WHERE change_type = 'I' AND c.id IS NOT NULL
GROUP BY 1, 2, 3
