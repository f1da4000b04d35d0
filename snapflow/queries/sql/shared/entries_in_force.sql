SELECT setting, resource_type, setting_value, update_id, effective_from
FROM (FROM accepted_updates
      QUALIFY row_number() OVER (PARTITION BY setting ORDER BY effective_from DESC, update_id DESC) = 1)
JOIN setting_entries USING (update_id, setting)
