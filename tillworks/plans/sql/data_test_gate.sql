SELECT *, failing_rows = 0 AS passed, max(failing_rows) OVER () = 0 AS published
FROM (FROM source_tests UNION ALL FROM staging_tests UNION ALL FROM mart_tests)
