SELECT message_id, 'start_copy' AS stage, received_ts AS enqueued_at, received_ts AS visible_at,
       NULL::TIMESTAMPTZ AS expires_at, true AS is_notification
FROM distinct_notifications
UNION ALL
SELECT message_id, stage, enqueued_at, enqueued_at + to_seconds(delay_s), enqueued_at + to_seconds(ttl_s), false
FROM distinct_messages
