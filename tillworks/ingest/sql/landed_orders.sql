SELECT * FROM orders_by_header(csv_records := landed_records)
