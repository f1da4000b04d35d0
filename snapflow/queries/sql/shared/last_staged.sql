SELECT * FROM staged_blocks
QUALIFY row_number() OVER (PARTITION BY snapshot_id, block_name ORDER BY staged_at DESC, size_bytes DESC) = 1
