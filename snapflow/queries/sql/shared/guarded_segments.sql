WITH guarded AS (
    SELECT m.*, CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN schema_version IS NULL OR enabled_process IS NULL OR coalesce(shard_index, -1) NOT BETWEEN 0 AND 3
            THEN 'bad_config'
        WHEN NOT enabled_process THEN 'disabled'
        WHEN NOT EXISTS (FROM stored_blobs b WHERE b.shard_index = s.shard_index AND b.container = (j ->> 'container'))
            THEN 'container_missing'
        WHEN snapshot_id IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'completed'
            AND segment_index IS NULL)
            THEN 'snapshot_done'
        WHEN EXISTS (FROM progress_markers p
                     WHERE marker = 'completed' AND p.snapshot_id = m.snapshot_id AND p.segment_index = m.segment_index)
            THEN 'segment_done'
        ELSE 'process' END AS verdict
    FROM checked_messages m LEFT JOIN type_settings s ON s.resource_type = type_key
    WHERE stage = 'process'
)
SELECT *, if(verdict = 'process' AND message_id > min(message_id)
           OVER (PARTITION BY snapshot_id, segment_index, verdict),
             'duplicate', verdict) AS outcome
FROM guarded
