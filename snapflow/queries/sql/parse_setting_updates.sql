SELECT * FROM setting_entries
