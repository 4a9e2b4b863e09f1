-- Every non-empty field of a well-quoted data record, and the number types it fits.
SELECT *,
       regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INT) IS NOT NULL AS fits_int,
       regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND ifnull(isfinite(try_cast(text AS DOUBLE)), false) AS fits_double
FROM (
    SELECT dataset, file_name, record_no, len(fields) AS width, unnest(fields) AS text,
           generate_subscripts(fields, 1) AS position
    FROM split_records WHERE record_no <> 0
)
WHERE text <> ''
