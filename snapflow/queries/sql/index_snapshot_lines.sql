SELECT snapshot_id, min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS line_count,
       min(start_byte) AS start_byte, sum(line_bytes)::BIGINT AS size_bytes, file_bytes
FROM placed_lines GROUP BY snapshot_id, line_id >> 8, file_bytes
