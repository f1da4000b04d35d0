WITH sized AS (
    SELECT snapshot_id, resource_id AS feed, epoch_us(event_ts) AS us,
           coalesce(sum(size_bytes), 0)::BIGINT AS file_bytes
    FROM first_notifications LEFT JOIN source_blocks USING (snapshot_id) WHERE resource_id IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, us - lag(us) OVER in_feed AS gap_us, file_bytes / nullif(lag(file_bytes) OVER in_feed, 0) AS size_ratio
    FROM sized WINDOW in_feed AS (PARTITION BY feed ORDER BY us, snapshot_id)
)
SELECT snapshot_id, feed, file_bytes, gap_us,
       coalesce(gap_us > 2 * quantile_disc(gap_us, 0.5) OVER (PARTITION BY feed), false) AS after_pause, size_ratio,
       CASE WHEN size_ratio IS NULL THEN 'unknown' WHEN size_ratio < 0.5 THEN 'shrunk' WHEN size_ratio > 2 THEN 'grown'
            ELSE 'steady' END AS size_flag
FROM compared
