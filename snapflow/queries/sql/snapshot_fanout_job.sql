SELECT * FROM fanned_out_files
