SELECT message_id, snapshot_id, type_key AS resource_type, CASE
    WHEN shard_index IS NULL OR s.snapshot_name IS NULL OR enabled_copy IS NULL THEN 'missing_config'
    WHEN shard_index NOT BETWEEN 0 AND 3 THEN 'bad_shard'
    WHEN file_name IS NULL THEN 'bad_uri'
    WHEN NOT enabled_copy THEN 'disabled'
    WHEN snapshot_id IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'copy_queued') THEN 'already_queued'
    WHEN least(coalesce(blocks_per_message, 0), coalesce(batch_limit, 0), coalesce(copy_spread_s, 0)) <= 0
        THEN 'bad_plan_config'
    WHEN snapshot_id NOT IN (SELECT snapshot_id FROM source_blocks) THEN 'no_blocks'
    WHEN message_id IN (SELECT message_id FROM usable_notifications) THEN 'accepted'
    ELSE 'duplicate' END AS outcome
FROM located_notifications LEFT JOIN type_settings s ON s.resource_type = type_key
