SELECT f[1] AS order_id, f[3] AS payment_type, try_cast(f[4] AS INT) AS payment_installments,
       try_cast(f[5] AS DOUBLE) AS payment_value
FROM loaded_records
WHERE dataset = 'payments'
