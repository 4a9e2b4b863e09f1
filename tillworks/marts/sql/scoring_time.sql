SELECT TIMESTAMP '2024-06-28 06:00:00' AS as_of
