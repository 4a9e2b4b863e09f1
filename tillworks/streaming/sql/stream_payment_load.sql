SELECT file_name, record_no, nullif(fields[1], '') AS order_id, try_cast(fields[2] AS INT) AS payment_sequential,
       nullif(fields[3], '') AS payment_type, try_cast(fields[4] AS INT) AS payment_installments,
       try_cast(fields[5] AS DOUBLE) AS payment_value
FROM split_records ANTI JOIN load_rejects USING (dataset, file_name, record_no)
WHERE dataset = 'payments' AND record_no <> 0
