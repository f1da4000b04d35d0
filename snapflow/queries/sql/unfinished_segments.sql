WITH totals AS (
    SELECT snapshot_id, max((j ->> 'total_segments')::INT) AS total_segments
    FROM checked_messages WHERE stage = 'process' AND is_valid GROUP BY ALL
), marked AS (
    SELECT snapshot_id, list(DISTINCT segment_index) FILTER (segment_index IS NOT NULL) AS indexes,
           bool_or(segment_index IS NULL) AS is_stopped
    FROM progress_markers WHERE marker = 'completed' GROUP BY ALL
), compared AS (
    SELECT *, [i FOR i IN range(total_segments) IF NOT list_contains(coalesce(indexes, []), i)] AS still_open
    FROM totals LEFT JOIN marked USING (snapshot_id)
)
SELECT snapshot_id, total_segments, total_segments - len(still_open) AS done_segments,
       coalesce(len(indexes), 0) - done_segments AS stray_markers, still_open[1]::INT AS first_open_segment,
       CASE WHEN len(still_open) = 0 THEN 'finished' WHEN is_stopped THEN 'stopped' ELSE 'open' END AS progress
FROM compared
