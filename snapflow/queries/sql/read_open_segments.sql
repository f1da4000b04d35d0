SELECT snapshot_id, segment_index, line_id, line_text
FROM queued_segment_lines JOIN snapshot_lines USING (snapshot_id, line_id)
