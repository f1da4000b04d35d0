SELECT date_trunc('hour', release_at) AS hour_start, stage,
       count(*) AS message_count, count(DISTINCT snapshot_id) AS snapshot_count
FROM (SELECT *, enqueued_at + to_seconds(delay_s) AS release_at FROM distinct_messages)
WHERE release_at > TIMESTAMPTZ '2025-03-09 12:00:00+00' AND (ttl_s IS NULL OR ttl_s > delay_s)
GROUP BY ALL
