SELECT record_id, o.repaired AS resource_id, n.repaired AS nested_id,
       coalesce(o.repaired != o.given, false) AS outer_changed,
       coalesce(n.repaired != n.given, false) AS nested_changed,
       resource IS NOT NULL AS has_resource, resource.name AS nested_name
FROM resource_records r LEFT JOIN repaired_ids o ON o.given = r.resource_id
    LEFT JOIN repaired_ids n ON n.given = r.resource.id
