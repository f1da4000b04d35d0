SELECT g.snapshot_id, segment_index, line_id
FROM guarded_segments g JOIN placed_lines l ON l.snapshot_id = g.snapshot_id
WHERE outcome = 'process' AND segment_index = start_byte::HUGEINT * try_cast(j ->> 'total_segments'
    AS INT) // file_bytes
