SELECT message_id, stage,
       message_id IN (SELECT message_id FROM judged_attempts WHERE is_last AND NOT is_ok) AS is_exhausted
FROM judged_attempts WHERE attempt = 1 AND NOT is_ok AND started_at >= TIMESTAMPTZ '2025-03-08 00:00:00+00'
