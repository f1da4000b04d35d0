SELECT container, count(*) AS message_count, count(DISTINCT snapshot_id) AS snapshot_count,
       count(*) FILTER (received_ts > event_ts + INTERVAL 1 HOUR) AS late_count, max(received_ts) AS last_received_ts
FROM located_notifications WHERE container IS NOT NULL GROUP BY ALL
