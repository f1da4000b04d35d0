WITH needs(stage, outcome, settings) AS (VALUES
    ('start_copy', 'missing_config', ['shard_index', 'snapshot_name', 'enabled_copy']),
    ('start_copy', 'bad_plan_config', ['blocks_per_message', 'batch_limit', 'copy_spread_s']),
    ('block_copy', 'checked', ['shard_index', 'copy_timeout_s']),
    ('await_copy', 'checked', ['shard_index', 'snapshot_name', 'segment_bytes', 'partition_count', 'target_type',
                               'scope_id', 'routing_type']),
    ('process', 'bad_config', ['shard_index', 'enabled_process', 'schema_version']),
    ('process', 'process', ['process_spread_s'])
), entries AS (
    UNPIVOT (SELECT resource_type AS type_key, COLUMNS(* EXCLUDE (resource_type))::VARCHAR FROM type_settings)
    ON COLUMNS(* EXCLUDE (type_key)) INTO NAME setting VALUE setting_value
), reached AS (
    SELECT 'start_copy' AS stage, outcome, snapshot_id, resource_type AS type_key FROM intake_outcomes
    UNION ALL SELECT stage, outcome, snapshot_id, type_key FROM guarded_segments
    UNION ALL SELECT stage, 'checked', snapshot_id, type_key FROM checked_messages WHERE stage = 'block_copy' AND is_valid
    UNION ALL SELECT stage, 'checked', snapshot_id, type_key FROM checked_messages
    WHERE stage = 'await_copy' AND is_valid
      AND snapshot_id NOT IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'segments_queued')
    QUALIFY message_id = min(message_id) OVER (PARTITION BY snapshot_id)
)
SELECT stage, type_key AS resource_type, setting, count(*) AS message_count,
       count(DISTINCT snapshot_id) AS snapshot_count
FROM reached JOIN (SELECT stage, outcome, unnest(settings) AS setting FROM needs) USING (stage, outcome)
ANTI JOIN entries USING (type_key, setting)
GROUP BY ALL
