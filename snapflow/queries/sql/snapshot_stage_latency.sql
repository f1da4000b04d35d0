WITH times AS (
    SELECT snapshot_id,
           min(us) FILTER (marker = 'copy_queued') AS planned,
           min(us) FILTER (marker = 'copy_completed') AS copied,
           min(us) FILTER (marker = 'segments_queued') AS queued,
           max(us) FILTER (marker = 'completed' AND segment_index IS NOT NULL) AS processed,
           count(segment_index) FILTER (marker = 'completed') AS done
    FROM (SELECT snapshot_id, marker, segment_index, min(epoch_us(done_at)) AS us FROM progress_markers GROUP BY ALL)
    GROUP BY ALL
)
SELECT snapshot_id, epoch_us(received_ts) - epoch_us(event_ts) AS arrival_us,
       planned - epoch_us(received_ts) AS plan_us,
       copied - planned AS copy_us, processed - queued AS process_us, processed - epoch_us(event_ts) AS total_us,
       coalesce(done, 0) AS done_segments
FROM first_notifications LEFT JOIN times USING (snapshot_id)
