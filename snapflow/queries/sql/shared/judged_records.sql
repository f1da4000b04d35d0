SELECT r.*, partition_count,
       allowed_tenants IS NOT NULL AS has_list,
       NOT has_list OR coalesce(list_contains([lower(t) FOR t IN allowed_tenants], lower(home_tenant)), false)
           AS is_allowed,
       CASE WHEN coalesce(partition_count, 0) <= 0 THEN 'unconfigured' WHEN NOT is_allowed THEN 'filtered'
            WHEN scope_type IS NULL THEN 'invalid' ELSE 'ingested' END AS fate
FROM scoped_records r LEFT JOIN type_settings s ON s.resource_type = type_key
