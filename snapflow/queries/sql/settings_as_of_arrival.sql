WITH in_force AS (
    SELECT message_id, type_key AS resource_type, setting, update_id
    FROM distinct_notifications LEFT JOIN accepted_updates ON effective_from <= received_ts
    QUALIFY row_number() OVER (PARTITION BY message_id, setting ORDER BY effective_from DESC, update_id DESC) = 1
), typed AS (
    SELECT message_id,
           (max(setting_value) FILTER (setting = 'enabled_copy'))::BOOLEAN AS enabled_copy,
           (max(setting_value) FILTER (setting = 'blocks_per_message'))::INT AS blocks_per_message,
           (max(setting_value) FILTER (setting = 'partition_count'))::INT AS partition_count,
           (max(setting_value) FILTER (setting = 'shard_index'))::INT AS shard_index,
           (max(setting_value) FILTER (setting = 'segment_mb'))::BIGINT AS segment_bytes
    FROM in_force LEFT JOIN setting_entries USING (update_id, setting, resource_type)
    GROUP BY message_id
)
SELECT *, (enabled_copy::BIGINT + blocks_per_message + partition_count + shard_index + segment_bytes) IS NOT NULL
           AS is_configured
FROM typed
