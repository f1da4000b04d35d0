SELECT m.message_id, m.stage, snapshot_id, expires_at, count(attempt) AS timely_attempts
FROM (SELECT *, enqueued_at + to_seconds(ttl_s) AS expires_at FROM distinct_messages) m
LEFT JOIN judged_attempts a ON a.message_id = m.message_id AND started_at < expires_at
WHERE expires_at <= TIMESTAMPTZ '2025-03-12 00:00:00+00'
GROUP BY ALL HAVING count(*) FILTER (is_ok OR is_last) = 0
