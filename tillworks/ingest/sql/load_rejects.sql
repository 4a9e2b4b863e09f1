SELECT dataset, file_name, record_no,
       CASE WHEN malformed THEN 'malformed' WHEN kind IN ('int', 'double') THEN 'bad_number'
            ELSE 'too_long' END AS reason,
       if(malformed, NULL, leftmost) AS column_name, record_text
FROM (
    SELECT *, len(fields) IS DISTINCT FROM columns AS malformed
    FROM split_records JOIN (SELECT DISTINCT dataset, columns FROM declared_columns) USING (dataset)
    WHERE record_no <> 0
)
LEFT JOIN (
    SELECT dataset, file_name, record_no, arg_min(column_name, position) AS leftmost, arg_min(kind, position) AS kind
    FROM field_values JOIN declared_columns USING (dataset, position)
    WHERE CASE kind WHEN 'int' THEN NOT fits_int WHEN 'double' THEN NOT fits_double
               ELSE length(text) > try_cast(kind AS INT) END
    GROUP BY ALL
) USING (dataset, file_name, record_no)
WHERE malformed OR leftmost IS NOT NULL
