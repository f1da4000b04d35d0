SELECT message_id, stage, snapshot_id,
       is_valid AND EXISTS (FROM progress_markers p WHERE p.snapshot_id = m.snapshot_id AND CASE stage
           WHEN 'block_copy' THEN marker IN ('copy_completed', 'segments_queued')
           WHEN 'await_copy' THEN marker = 'segments_queued'
           ELSE marker = 'completed' AND coalesce(p.segment_index, m.segment_index) = m.segment_index END)
           AS is_finished
FROM checked_messages m
