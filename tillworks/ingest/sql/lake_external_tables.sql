WITH landings AS (
    SELECT unnest(if(header = declared, [1, 2], [2])) AS landing_no, dataset, file_name, header
    FROM source_files
    SEMI JOIN landed_records USING (dataset, file_name)
    JOIN (SELECT dataset, list(column_name ORDER BY position) AS declared FROM declared_columns GROUP BY 1)
    USING (dataset)
), shown AS (
    SELECT landing_no, dataset, header, fields
    FROM landings JOIN split_records USING (dataset, file_name)
    WHERE record_no <> 0 AND len(fields) = len(header)
)
SELECT landing_no, dataset, column_name, count(fields) AS table_rows, count(text) AS filled_values,
       ifnull(sum(length(text)), 0)::BIGINT AS text_length
FROM (
    SELECT *, nullif(fields[list_position(header, column_name)], '') AS text
    FROM (SELECT DISTINCT landing_no, dataset, unnest(header) AS column_name FROM landings)
    LEFT JOIN shown USING (landing_no, dataset)
)
GROUP BY 1, 2, 3
