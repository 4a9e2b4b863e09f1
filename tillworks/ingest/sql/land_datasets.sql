SELECT dataset, file_name, row_count, len(header)::INT AS column_count,
       ifnull(string_agg(column_name, ',' ORDER BY position) FILTER (NOT list_contains(header, column_name)), '')
           AS missing_columns,
       CASE WHEN row_count = 0 THEN 'empty' WHEN missing_columns <> '' THEN 'missing_columns' END AS error,
       if(error IS NULL, 'success', 'failed') AS status
FROM source_files JOIN declared_columns USING (dataset)
WHERE is_required
GROUP BY dataset, file_name, row_count, header
