WITH cut AS (
    SELECT line_id, snapshot_id, resource_id AS feed, partition_count, process_spread_s AS horizon, allowed_tenants,
           (start_byte::HUGEINT * ((file_bytes - 1) // segment_bytes + 1) // file_bytes)::INT AS segment_index
    FROM placed_lines JOIN usable_notifications USING (snapshot_id)
    WHERE snapshot_id NOT IN (SELECT snapshot_id FROM unstaged_blocks)
      AND snapshot_id IN (SELECT snapshot_id FROM (SELECT snapshot_id, 1 AS n FROM last_staged
                                                   UNION ALL SELECT snapshot_id, -1 FROM source_blocks)
                          GROUP BY ALL HAVING sum(n) >= 0)
      AND type_key IN (SELECT resource_type FROM type_settings
                       WHERE routing_type IS NOT NULL AND target_type != '' AND scope_id != '')
      AND enabled_process AND schema_version IS NOT NULL AND segment_bytes > 0 AND partition_count > 0
          AND process_spread_s > 0
), files AS (
    SELECT snapshot_id, segment_index, (scope_hash * partition_count // 4294967296)::INT AS partition_id, scope_type,
           count(*) AS record_count, feed AS scope_id, horizon
    FROM cut JOIN scoped_documents USING (snapshot_id, line_id)
    ANTI JOIN (SELECT snapshot_id, segment_index FROM cut JOIN line_pieces USING (line_id) WHERE NOT is_sound)
        USING (snapshot_id, segment_index)
    WHERE scope_type IS NOT NULL
      AND (allowed_tenants IS NULL OR list_contains([lower(t) FOR t IN allowed_tenants], lower(home_tenant)))
    GROUP BY ALL
)
SELECT * EXCLUDE (horizon, i, n), i // (1 + n // horizon) * (1 + horizon // n) AS delay_s
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, segment_index ORDER BY partition_id, scope_type) - 1 AS i,
             count(*) OVER (PARTITION BY snapshot_id, segment_index) + 1 AS n FROM files)
