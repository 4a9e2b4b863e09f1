SELECT ifnull(d.dataset, h.dataset) AS dataset, ifnull(d.file_name, h.file_name) AS file_name,
       ifnull(d.column_name, h.column_name) AS column_name,
       d.position AS declared_position, h.position AS header_position,
       CASE WHEN d.position = h.position THEN 'same' WHEN d.position <> h.position THEN 'moved'
            WHEN d.position IS NULL THEN 'added' ELSE 'missing' END AS status,
       CASE WHEN status IN ('same', 'moved') THEN count(*) FILTER (
           CASE kind WHEN 'int' THEN NOT fits_int WHEN 'double' THEN NOT fits_double
                ELSE length(text) > try_cast(kind AS INT) END
       ) END AS misfit_values
FROM (FROM source_files JOIN declared_columns USING (dataset)) d
FULL JOIN (FROM header_names SEMI JOIN declared_columns USING (dataset)) h
  ON (h.dataset, h.file_name, h.column_name) = (d.dataset, d.file_name, d.column_name)
LEFT JOIN field_values v
  ON v.dataset = h.dataset AND v.file_name = h.file_name AND v.width = h.width AND v.position = h.position
GROUP BY 1, 2, 3, 4, 5, 6
