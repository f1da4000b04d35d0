WITH messages AS (
    SELECT snapshot_id, copy_spread_s AS horizon,
           block_no // blocks_per_message AS message_no,
           block_no // blocks_per_message // batch_limit AS batch_no,
           min(start_offset) AS start_offset,
           sum(size_bytes)::BIGINT AS size_bytes,
           list(block_name ORDER BY block_pos) AS block_names
    FROM placed_blocks JOIN usable_notifications USING (snapshot_id)
    WHERE snapshot_id NOT IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'copy_queued')
    GROUP BY ALL
)
SELECT * EXCLUDE (horizon, n), batch_no // (1 + n // horizon) * (1 + horizon // n) AS delay_s
FROM (SELECT *, max(batch_no) OVER (PARTITION BY snapshot_id) + 2 AS n FROM messages)
