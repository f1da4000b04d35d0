SELECT * FROM source_blocks ANTI JOIN staged_blocks USING (snapshot_id, block_name)
