SELECT dataset, file_name, (sum(strlen(record_text)) + count(*))::BIGINT AS size_bytes, size_bytes / 1048576 AS size_mb,
       if(size_bytes > 104857, 'valid', 'too_small') AS status
FROM csv_records
GROUP BY 1, 2
