SELECT d.*, segment_index, (scope_hash * partition_count // 4294967296)::INT AS partition_id,
       CASE WHEN allowed_tenants IS NOT NULL
                 AND list_contains([lower(t) FOR t IN allowed_tenants], lower(home_tenant)) IS NOT TRUE THEN 'filtered'
            WHEN scope_type IS NULL THEN 'invalid' ELSE 'ingested' END AS fate
FROM processed_segments JOIN queued_segment_lines USING (snapshot_id, segment_index)
JOIN scoped_documents d USING (snapshot_id, line_id)
