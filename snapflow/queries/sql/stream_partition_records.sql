SELECT * EXCLUDE (group_no, n) FROM record_groups
