SELECT snapshot_id, snapshot_name, event_ts, count(block_pos) AS block_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS file_bytes, max(size_bytes) AS largest_block
FROM first_notifications LEFT JOIN type_settings s ON s.resource_type = type_key
    LEFT JOIN source_blocks USING (snapshot_id)
GROUP BY ALL
