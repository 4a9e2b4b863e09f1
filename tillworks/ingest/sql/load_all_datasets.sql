SELECT dataset, file_name, row_count AS records, ifnull(bad, 0) AS bad_records,
       if(bad > 100, 'failed', 'loaded') AS status, count(DISTINCT record_no) AS loaded_rows,
       count(record_no) - count(f[position]) AS null_fields,
       ifnull(sum(length(f[position])) FILTER (kind NOT IN ('int', 'double')), 0)::BIGINT AS text_length,
       ifnull(sum(abs(try_cast(f[position] AS DOUBLE))) FILTER (kind IN ('int', 'double')), 0) AS number_sum
FROM source_files
JOIN declared_columns USING (dataset)
LEFT JOIN (SELECT dataset, file_name, count(*) AS bad FROM load_rejects GROUP BY ALL) USING (dataset, file_name)
LEFT JOIN loaded_records USING (dataset, file_name)
GROUP BY dataset, file_name, row_count, bad
