-- The files of the five datasets, with their header names.
SELECT dataset, file_name, count(*) FILTER (record_no <> 0) AS row_count,
       ifnull(any_value(fields) FILTER (record_no = 0), []) AS header
FROM split_records
WHERE dataset IN (SELECT dataset FROM declared_columns)
GROUP BY ALL
