SELECT snapshot_id, marker, segment_index, min(done_at) AS first_done_at, max(done_at) AS last_done_at
FROM progress_markers GROUP BY ALL
