SELECT dataset, column_name, count(DISTINCT file_name) AS files, count(text) AS value_count,
       count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]{1,18}')) AS integer_values,
       count(*) FILTER (fits_double) AS number_values,
       count(*) FILTER (
           strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = text AND text >= '0001'
       ) AS time_values,
       CASE value_count WHEN 0 THEN 'string' WHEN integer_values THEN 'bigint' WHEN number_values THEN 'double'
            WHEN time_values THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM header_names LEFT JOIN field_values USING (dataset, file_name, width, position)
GROUP BY 1, 2
