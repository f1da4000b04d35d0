SELECT g.*, f.* EXCLUDE (snapshot_id),
       group_no // (1 + n // process_spread_s) * (1 + process_spread_s // n) AS delay_s
FROM record_groups g JOIN first_notifications f USING (snapshot_id) JOIN type_settings s ON s.resource_type = type_key
WHERE process_spread_s > 0
