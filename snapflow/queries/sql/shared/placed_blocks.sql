SELECT *,
       row_number() OVER listing - 1 AS block_no,
       (sum(size_bytes) OVER listing - size_bytes)::BIGINT AS start_offset
FROM source_blocks
WINDOW listing AS (PARTITION BY snapshot_id ORDER BY block_pos)
