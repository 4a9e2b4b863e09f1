-- Every raw payment with its amount in cents, read from the shortest decimal form of the value.
SELECT *, trim(order_id, ' ') AS id,
       CASE WHEN abs(payment_value) < 1e12
            THEN (round(try_cast(payment_value::VARCHAR AS DECIMAL(38, 22)), 2) * 100)::BIGINT END AS cents,
       coalesce(order_id IS NOT NULL AND cents > 0, false) AS kept
FROM raw_payments
