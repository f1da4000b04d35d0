SELECT snapshot_id, count(block_pos) AS listed_blocks, count(DISTINCT s.block_name) AS staged_names,
       count(*) FILTER (staged_at IS NULL) AS missing_blocks, count(*) FILTER (block_pos IS NULL) AS extra_names,
       count(*) FILTER (s.size_bytes != b.size_bytes) AS wrong_size_blocks,
       listed_blocks > 0 AND staged_names >= listed_blocks AS count_reached,
       listed_blocks > 0 AND missing_blocks = 0 AND wrong_size_blocks = 0 AS is_complete
FROM source_blocks b FULL JOIN last_staged s USING (snapshot_id, block_name)
GROUP BY snapshot_id
