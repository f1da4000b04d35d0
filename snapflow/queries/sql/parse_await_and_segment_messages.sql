SELECT message_id, stage, body_type AS resource_type, j ->> '$.notification.data_uri' AS data_uri,
       try_cast(j ->> '$.notification.event_ts' AS TIMESTAMPTZ) AS event_ts,
       lower(j ->> 'correlation_id') AS correlation_id,
       coalesce((j ->> 'version')::INT, 1) AS message_version,
       if(stage = 'await_copy', j ->> 'expected_blocks', NULL)::INT AS expected_blocks,
       if(stage = 'process', segment_index, NULL) AS segment_index,
       if(stage = 'process', j ->> 'total_segments', NULL)::INT AS total_segments,
       if(stage = 'process', j ->> 'partition_count', NULL)::INT AS partition_count,
       if(stage = 'process', j ->> 'target_type', NULL) AS target_type,
       if(stage = 'process', coalesce(j ->> 'scope_id', '/'), NULL) AS scope_id,
       if(stage = 'process', coalesce(j ->> 'routing_type', '0'), NULL)::INT AS routing_type
FROM checked_messages WHERE is_valid AND stage IN ('await_copy', 'process')
