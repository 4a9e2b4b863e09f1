SELECT * FROM csv_records SEMI JOIN (FROM land_datasets WHERE status = 'success') USING (dataset, file_name)
