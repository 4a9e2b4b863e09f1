-- The good records of the files within the reject budget, with empty fields as null.
SELECT dataset, file_name, record_no, list_transform(fields, lambda field: nullif(field, '')) AS f,
       TIMESTAMP '2024-06-28 06:00:00' AS _loaded_at
FROM split_records
ANTI JOIN load_rejects USING (dataset, file_name, record_no)
ANTI JOIN (SELECT dataset, file_name FROM load_rejects GROUP BY ALL HAVING count(*) > 100) USING (dataset, file_name)
WHERE record_no <> 0 AND dataset IN (SELECT dataset FROM declared_columns)
