WITH compared AS (
    SELECT type_key, lower(home_tenant) AS reporter, snapshot_id, is_allowed,
           setting_value IS NULL OR coalesce(reporter != ''
               AND list_contains(string_split(setting_value, ','), reporter), false)
               AS will_be_allowed
    FROM judged_records LEFT JOIN entries_in_force e ON e.resource_type = type_key AND setting = 'allowed_tenants'
)
SELECT type_key AS resource_type, reporter AS tenant, if(will_be_allowed, 'admitted', 'dropped') AS effect,
       count(*) AS record_count, count(DISTINCT snapshot_id) AS snapshot_count
FROM compared WHERE is_allowed != will_be_allowed GROUP BY ALL
