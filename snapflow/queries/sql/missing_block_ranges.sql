WITH missing AS (
    SELECT *, block_no - row_number() OVER (PARTITION BY snapshot_id ORDER BY block_no) AS run
    FROM placed_blocks SEMI JOIN unstaged_blocks USING (snapshot_id, block_pos)
    WHERE snapshot_id IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'copy_queued'
                          EXCEPT SELECT snapshot_id FROM progress_markers
                              WHERE marker IN ('copy_completed', 'segments_queued')
                          EXCEPT SELECT snapshot_id FROM stored_blobs WHERE blob_kind = 'copy')
)
SELECT snapshot_id, min(block_pos) AS first_pos, max(block_pos) AS last_pos, count(*) AS block_count,
       min(start_offset) AS start_offset, sum(size_bytes)::BIGINT AS size_bytes
FROM missing GROUP BY snapshot_id, run
