SELECT * FROM processed_files
