SELECT * FROM copy_ranges
