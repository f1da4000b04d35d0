WITH restored AS (
    SELECT message_id, true AS is_notification, true AS is_valid, resource_type, data_uri, NULL AS segment_index
    FROM distinct_notifications
    UNION ALL
    SELECT message_id, false, is_valid, body_type,
           if(stage = 'block_copy', j ->> 'partner_uri', j ->> '$.notification.data_uri'), segment_index
    FROM checked_messages
)
SELECT message_type, message_id, snapshot_id, CASE
    WHEN message_id IN (SELECT replay_of FROM queue_messages) THEN 'replayed'
    WHEN NOT is_valid THEN 'unreadable'
    WHEN EXISTS (FROM progress_markers p WHERE p.snapshot_id = f.snapshot_id AND CASE message_type
            WHEN 'start_copy' THEN marker = 'copy_queued'
            WHEN 'block_copy' THEN marker IN ('copy_completed', 'segments_queued')
            WHEN 'await_copy' THEN marker = 'segments_queued'
            ELSE marker = 'completed' AND (p.segment_index IS NULL OR p.segment_index = r.segment_index) END)
                THEN 'obsolete'
    ELSE 'requeue' END AS decision,
    if(is_valid, resource_type, NULL) AS resource_type, if(is_valid, data_uri, NULL) AS data_uri
FROM failed_messages f JOIN restored r USING (message_id, is_notification)
