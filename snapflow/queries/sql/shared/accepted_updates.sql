SELECT * FROM setting_updates WHERE update_id NOT IN (SELECT update_id FROM setting_entries WHERE fault IS NOT NULL)
