WITH deadlines AS (
    SELECT snapshot_id, min(done_at) + INTERVAL 2 HOUR AS deadline
    FROM progress_markers WHERE marker = 'copy_queued' GROUP BY ALL
), listed AS (
    SELECT *, NOT EXISTS (FROM staged_blocks s WHERE s.snapshot_id = b.snapshot_id AND s.block_name = b.block_name
                                                 AND staged_at <= deadline) AS is_missing
    FROM deadlines JOIN source_blocks b USING (snapshot_id)
    WHERE NOT EXISTS (FROM progress_markers p WHERE p.snapshot_id = b.snapshot_id AND done_at <= deadline
                                                AND marker IN ('copy_completed', 'segments_queued'))
)
SELECT snapshot_id, deadline, count(*) AS listed_blocks, count(*) FILTER (is_missing) AS missing_blocks,
       (sum(size_bytes) FILTER (is_missing))::BIGINT AS missing_bytes
FROM listed GROUP BY ALL HAVING missing_blocks > 0
