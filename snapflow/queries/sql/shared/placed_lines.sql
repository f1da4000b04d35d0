SELECT *,
       strlen(line_text) + 1 AS line_bytes,
       row_number() OVER in_file AS line_no,
       (sum(strlen(line_text) + 1) OVER in_file - line_bytes)::BIGINT AS start_byte,
       (sum(strlen(line_text) + 1) OVER (PARTITION BY snapshot_id))::BIGINT AS file_bytes
FROM snapshot_lines
WINDOW in_file AS (PARTITION BY snapshot_id ORDER BY line_id)
