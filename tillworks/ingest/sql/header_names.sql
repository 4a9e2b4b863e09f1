-- Each name in a file's header, at its first position.
SELECT DISTINCT dataset, file_name, column_name, list_position(fields, column_name) AS position, len(fields) AS width
FROM (SELECT *, unnest(fields) AS column_name FROM split_records WHERE record_no = 0)
