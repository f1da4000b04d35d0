SELECT * FROM entries_in_force
