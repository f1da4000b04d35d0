WITH described AS (
    SELECT message_id, snapshot_id, 'start_copy' AS message_type, provider AS dimension, origin_ts AS dimension_ts,
           NULL AS payload, true AS is_notification
    FROM distinct_notifications
    UNION ALL
    SELECT message_id, snapshot_id, stage,
           CASE stage WHEN 'block_copy' THEN j ->> 'container' WHEN 'await_copy' THEN j -> 'notification' ->> 'provider'
                      WHEN 'process' THEN j ->> 'target_type' END,
           try_cast(CASE WHEN stage = 'await_copy' THEN j -> 'notification' ->> 'event_ts'
                         WHEN stage IN ('block_copy', 'process') THEN j ->> 'snapshot_ts' END AS TIMESTAMPTZ),
           body, false
    FROM checked_messages
)
SELECT message_id, snapshot_id, message_type, attempt AS attempts, ended_at AS failed_at,
       coalesce(outcome, 'lost') AS reason, dimension, dimension_ts, payload, is_notification
FROM described JOIN judged_attempts USING (message_id)
WHERE is_last AND NOT is_ok
QUALIFY attempt = min(attempt) OVER (PARTITION BY message_id)
