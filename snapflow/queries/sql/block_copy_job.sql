WITH incoming AS (
    SELECT r.snapshot_id, block_name, r.size_bytes
    FROM copy_ranges r JOIN type_settings s ON s.resource_type = lower(r.resource_type)
    WHERE copy_timeout_s > 0 AND shard_index BETWEEN 0 AND 3
      AND NOT EXISTS (FROM stored_blobs b
                      WHERE b.shard_index = s.shard_index AND b.container = r.container AND b.blob_path = r.blob_path)
    QUALIFY row_number() OVER (PARTITION BY r.snapshot_id, block_name ORDER BY message_id DESC, entry_no DESC) = 1
)
SELECT snapshot_id, block_name, coalesce(i.size_bytes, l.size_bytes) AS size_bytes,
       CASE WHEN l.size_bytes IS NULL THEN 'inserted' WHEN i.size_bytes IS NULL THEN 'kept'
           ELSE 'replaced' END AS merge_action
FROM incoming i FULL JOIN last_staged l USING (snapshot_id, block_name)
