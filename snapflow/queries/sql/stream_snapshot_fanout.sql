SELECT * EXCLUDE (scope_id) FROM fanned_out_files
