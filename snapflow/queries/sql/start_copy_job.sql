SELECT * FROM planned_copies
