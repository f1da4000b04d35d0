SELECT snapshot_id, block_no, block_name, s.size_bytes,
       (sum(s.size_bytes) OVER (PARTITION BY snapshot_id ORDER BY block_no) - s.size_bytes)::BIGINT AS start_offset,
       staged_at
FROM placed_blocks JOIN last_staged s USING (snapshot_id, block_name)
WHERE snapshot_id NOT IN (SELECT snapshot_id FROM unstaged_blocks)
