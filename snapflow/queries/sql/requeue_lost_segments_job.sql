WITH latest AS (
    SELECT snapshot_id, segment_index, message_id, message_state, outcome
    FROM guarded_segments g JOIN message_states USING (message_id)
    WHERE is_valid AND message_state != 'future'
      AND NOT EXISTS (FROM progress_markers p WHERE marker = 'completed' AND p.snapshot_id = g.snapshot_id
                                                AND coalesce(p.segment_index, g.segment_index) = g.segment_index)
    WINDOW segment AS (PARTITION BY snapshot_id, segment_index)
    QUALIFY row_number() OVER (segment ORDER BY g.enqueued_at DESC, message_id DESC) = 1
        AND NOT bool_or(message_state IN ('delayed', 'due')) OVER segment
)
SELECT snapshot_id, segment_index, message_id AS last_message_id, message_state AS last_state,
       CASE WHEN message_state = 'poisoned' THEN 'dead_letter'
            WHEN outcome IN ('bad_config', 'disabled', 'container_missing') THEN outcome
            ELSE 'requeued' END AS decision,
       if(decision = 'requeued', TIMESTAMPTZ '2025-03-10 12:00:00+00', NULL) AS expires_at
FROM latest
