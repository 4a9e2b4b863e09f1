-- Every record with its unquoted fields, which are null if its quoting is broken.
SELECT *,
       CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN list_transform(
           regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^",]*),', 1),
           lambda field: if(field LIKE '"%', replace(substr(field, 2, length(field) - 2), '""', '"'), field)
       ) END AS fields
FROM csv_records
