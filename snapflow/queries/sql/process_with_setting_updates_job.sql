WITH in_force AS (
    SELECT message_id, type_key AS resource_type, setting, update_id
    FROM checked_messages JOIN accepted_updates ON effective_from <= enqueued_at WHERE stage = 'process'
    QUALIFY row_number() OVER (PARTITION BY message_id, setting ORDER BY effective_from DESC, update_id DESC) = 1
), updated AS (
    SELECT message_id, map_from_entries(list((setting, setting_value))) AS u
    FROM in_force LEFT JOIN setting_entries USING (update_id, setting, resource_type) GROUP BY ALL
), configured AS (
    SELECT m.*, shard_index,
           if(map_contains(u, 'enabled_process'), u['enabled_process']::BOOLEAN, enabled_process) AS enabled,
           if(map_contains(u, 'schema_version'), u['schema_version'], schema_version) AS version,
           if(map_contains(u, 'process_spread_s'), u['process_spread_s']::INT, process_spread_s) AS horizon,
           if(map_contains(u, 'allowed_tenants'), [t FOR t IN string_split(u['allowed_tenants'], ',') IF t != ''],
              allowed_tenants) AS tenants
    FROM checked_messages m LEFT JOIN updated USING (message_id) LEFT JOIN type_settings ON resource_type = type_key
    WHERE stage = 'process'
), guarded AS (
    SELECT *, CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN version IS NULL OR enabled IS NULL OR coalesce(shard_index, -1) NOT BETWEEN 0 AND 3 THEN 'bad_config'
        WHEN NOT enabled THEN 'disabled'
        WHEN NOT EXISTS (FROM stored_blobs b WHERE b.shard_index = m.shard_index AND b.container = (j ->> 'container'))
            THEN 'container_missing'
        WHEN snapshot_id IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'completed' AND segment_index IS NULL)
            THEN 'snapshot_done'
        WHEN EXISTS (FROM progress_markers p
                     WHERE marker = 'completed' AND p.snapshot_id = m.snapshot_id AND p.segment_index = m.segment_index)
            THEN 'segment_done' END AS refusal
    FROM configured m
), handled AS (
    FROM guarded WHERE refusal IS NULL QUALIFY message_id = min(message_id) OVER (PARTITION BY snapshot_id, segment_index)
), handled_lines AS (
    SELECT message_id, line_id, tenants, try_cast(j ->> 'partition_count' AS INT) AS partition_count
    FROM handled JOIN placed_lines USING (snapshot_id)
    WHERE segment_index = start_byte::HUGEINT * try_cast(j ->> 'total_segments' AS INT) // file_bytes
), published AS (
    SELECT message_id, count(DISTINCT (scope_hash * partition_count // 4294967296, scope_type)) AS files, count(*) AS records
    FROM handled_lines JOIN scoped_documents USING (line_id)
    WHERE scope_type IS NOT NULL AND (tenants IS NULL OR list_contains([lower(t) FOR t IN tenants], lower(home_tenant)))
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(refusal, CASE
        WHEN message_id NOT IN (SELECT message_id FROM handled) THEN 'duplicate'
        WHEN message_id IN (SELECT message_id FROM handled_lines JOIN line_pieces USING (line_id) WHERE NOT is_sound)
             OR coalesce(horizon, 0) <= 0 THEN 'failed'
        ELSE 'completed' END) AS outcome
    FROM guarded LEFT JOIN published USING (message_id)
)
SELECT message_id, snapshot_id, outcome,
       if(outcome = 'completed', if(version = '5.0', 'v5', 'v3'), NULL) AS schema_used,
       if(outcome = 'completed', coalesce(files, 0), NULL) AS file_count,
       if(outcome = 'completed', coalesce(records, 0), NULL) AS record_count,
       if(outcome = 'completed', (files - 1) // (1 + (files + 1) // horizon) * (1 + horizon // (files + 1)), NULL)
           AS last_delay_s
FROM judged
