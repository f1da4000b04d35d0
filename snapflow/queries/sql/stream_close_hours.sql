WITH hourly AS (
    SELECT *, date_trunc('hour', event_ts) AS hour_start FROM distinct_notifications
), closings AS (
    SELECT hour_start, min(received_ts) AS closed_at
    FROM (SELECT DISTINCT hour_start FROM hourly) JOIN notifications ON event_ts >= hour_start + INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT hour_start, closed_at,
       count(*) FILTER (received_ts <= closed_at) AS message_count,
       count(DISTINCT snapshot_id) FILTER (received_ts <= closed_at) AS snapshot_count,
       count(*) FILTER (received_ts > closed_at) AS late_count
FROM hourly JOIN closings USING (hour_start) GROUP BY ALL
