SELECT g.* EXCLUDE (n), repaired AS first_resource_id, TIMESTAMPTZ '2025-03-19 00:00:00+00' AS link_expires_at
FROM record_groups g JOIN resource_records ON record_id = first_record_id
LEFT JOIN repaired_ids ON given = resource_id
