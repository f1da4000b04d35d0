WITH ended AS (FROM judged_attempts WHERE ended_at <= TIMESTAMPTZ '2025-03-09 12:00:00+00')
SELECT *, CASE WHEN enqueued_at > TIMESTAMPTZ '2025-03-09 12:00:00+00' THEN 'future'
               WHEN message_id IN (SELECT message_id FROM ended WHERE is_ok) THEN 'handled'
               WHEN message_id IN (SELECT message_id FROM ended WHERE is_last) THEN 'poisoned'
               WHEN expires_at <= TIMESTAMPTZ '2025-03-09 12:00:00+00' THEN 'expired'
               WHEN visible_at > TIMESTAMPTZ '2025-03-09 12:00:00+00' THEN 'delayed'
               ELSE 'due' END AS message_state
FROM envelopes
