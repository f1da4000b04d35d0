WITH cut AS (
    SELECT l.*, ((file_bytes - 1) // segment_bytes + 1)::INT AS total_segments,
           (start_byte::HUGEINT * total_segments // file_bytes)::INT AS segment_index
    FROM placed_lines l JOIN first_notifications USING (snapshot_id) JOIN type_settings s ON s.resource_type = type_key
    WHERE segment_bytes > 0
)
SELECT snapshot_id, segment_index, total_segments, count(line_id) AS line_count,
       coalesce(sum(line_bytes), 0)::BIGINT AS size_bytes, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM (SELECT *, unnest(range(total_segments))::INT AS segment_index
    FROM (SELECT DISTINCT snapshot_id, total_segments FROM cut))
LEFT JOIN cut USING (snapshot_id, segment_index, total_segments)
GROUP BY ALL
