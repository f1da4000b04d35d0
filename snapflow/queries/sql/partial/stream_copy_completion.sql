SELECT snapshot_id, count(*) AS listed_blocks, sum(size_bytes)::BIGINT AS file_bytes
FROM source_blocks WHERE snapshot_id NOT IN (SELECT snapshot_id FROM unstaged_blocks) GROUP BY ALL
