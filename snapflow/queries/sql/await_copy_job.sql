WITH handled AS (
    SELECT snapshot_id, type_key, (j ->> 'expected_blocks')::INT AS expected_blocks,
           regexp_extract(regexp_extract(j ->> '$.notification.data_uri', '^[^?#]*'),
                          '(?s)^[A-Za-z]+://[^/]+(/.*)?/([^/]*)$', 2) AS last_segment
    FROM checked_messages
    WHERE stage = 'await_copy' AND is_valid
      AND snapshot_id NOT IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'segments_queued')
    QUALIFY message_id = min(message_id) OVER (PARTITION BY snapshot_id)
        AND (j ->> '$.notification.event_ts') != ''
        AND regexp_replace(last_segment, '(?i)%2e', '.', 'g') NOT SIMILAR TO '(\.[^.]*)?'
), measured AS (
    SELECT *,
           (SELECT max(size_bytes) FROM stored_blobs b WHERE blob_kind = 'copy' AND b.snapshot_id = h.snapshot_id)
               AS stored,
           (SELECT count(*) FROM last_staged l WHERE l.snapshot_id = h.snapshot_id) AS staged_names,
           (SELECT sum(l.size_bytes) FROM source_blocks JOIN last_staged l USING (snapshot_id, block_name)
            WHERE l.snapshot_id = h.snapshot_id) AS staged_bytes
    FROM handled h
), files AS (
    SELECT *, coalesce(stored, staged_bytes)::BIGINT AS file_bytes,
           ((file_bytes::HUGEINT + segment_bytes - 1) // segment_bytes)::INT AS total_segments
    FROM measured JOIN type_settings ON resource_type = type_key
    WHERE snapshot_name IS NOT NULL AND routing_type IS NOT NULL AND shard_index BETWEEN 0 AND 3
      AND segment_bytes > 0 AND partition_count > 0 AND target_type != '' AND scope_id != ''
      AND (stored IS NOT NULL
           OR staged_names >= expected_blocks
              AND snapshot_id NOT IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'copy_completed')
              AND snapshot_id NOT IN (SELECT snapshot_id FROM unstaged_blocks))
)
SELECT snapshot_id, unnest(range(total_segments))::INT AS segment_index, total_segments, file_bytes,
       stored IS NULL AS newly_committed, partition_count, target_type, scope_id, routing_type
FROM files
