SELECT dataset, file_name, column_name, row_count, row_count - count(text) AS null_count,
       100 * null_count / row_count AS null_pct, 10 * null_count > row_count AS warning
FROM land_datasets
JOIN (SELECT dataset, column_name FROM declared_columns WHERE is_required) USING (dataset)
JOIN header_names USING (dataset, file_name, column_name)
LEFT JOIN field_values USING (dataset, file_name, width, position)
WHERE status = 'success'
GROUP BY 1, 2, 3, 4
