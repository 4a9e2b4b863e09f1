SELECT unnest([TIMESTAMP '2024-03-28 06:00:00', TIMESTAMP '2024-06-28 06:00:00']) AS cut
