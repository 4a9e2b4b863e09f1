SELECT * FROM mart_of_files(csv_records := landed_records)
