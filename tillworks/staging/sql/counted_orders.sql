-- The staged rows that count as purchases, with their value in cents.
SELECT * FROM staged_cents WHERE order_status = 'DELIVERED' AND cents > 0 AND order_date IS NOT NULL
