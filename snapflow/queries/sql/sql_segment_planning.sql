WITH files AS (
    SELECT snapshot_id, sum(size_bytes) AS bytes, ((bytes + segment_bytes - 1) // segment_bytes)::INT AS total_segments
    FROM source_blocks JOIN first_notifications USING (snapshot_id) JOIN type_settings s ON s.resource_type = type_key
    WHERE segment_bytes > 0 GROUP BY snapshot_id, segment_bytes
)
SELECT snapshot_id, i::INT AS segment_index, total_segments,
       ((i * bytes + total_segments - 1) // total_segments)::BIGINT AS start_byte,
       (((i + 1) * bytes + total_segments - 1) // total_segments)::BIGINT AS end_byte
FROM (SELECT *, unnest(range(total_segments)) AS i FROM files)
