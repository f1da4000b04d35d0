WITH still_open AS (
    SELECT snapshot_id, count(*) AS segments
    FROM (SELECT snapshot_id, segment_index FROM checked_messages WHERE stage = 'process' AND is_valid
          EXCEPT SELECT snapshot_id, segment_index FROM progress_markers WHERE marker = 'completed')
    GROUP BY ALL
), doomed AS (
    SELECT b.*, snapshot_id IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'segments_queued') AS is_queued
    FROM stored_blobs b JOIN judged_containers USING (shard_index, container)
    WHERE verdict = 'removed' AND blob_kind = 'copy' AND snapshot_id IS NOT NULL
      AND snapshot_id NOT IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'completed'
          AND segment_index IS NULL)
)
SELECT shard_index, container, blob_path, snapshot_id, size_bytes,
       if(is_queued, 'open_segments', 'never_queued') AS hazard,
       coalesce(segments, 0) AS open_segments
FROM doomed LEFT JOIN still_open USING (snapshot_id) WHERE NOT is_queued OR segments > 0
