SELECT unnest(generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS cut
