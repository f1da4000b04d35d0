-- Every check of stage one but the ledger's.
SELECT n.*, s.* EXCLUDE (resource_type, snapshot_name, routing_type)
FROM located_notifications n JOIN type_settings s ON s.resource_type = type_key
WHERE file_name IS NOT NULL AND enabled_copy AND s.snapshot_name IS NOT NULL AND shard_index BETWEEN 0 AND 3
  AND blocks_per_message > 0 AND batch_limit > 0 AND copy_spread_s > 0
  AND snapshot_id IN (SELECT snapshot_id FROM source_blocks)
QUALIFY message_id = min(message_id) OVER (PARTITION BY snapshot_id)
