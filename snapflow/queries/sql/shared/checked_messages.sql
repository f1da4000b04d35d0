-- DuckDB also reads trailing commas, NaN and Infinity, so those are looked for outside the strings.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
                   THEN body END::JSON AS j
    FROM distinct_messages
), required AS (
    SELECT *, CASE stage
        WHEN 'block_copy' THEN ['partner_uri', 'snapshot_ts', 'resource_type', 'container', 'blob_path', 'blocks']
        WHEN 'await_copy' THEN ['notification', 'expected_blocks']
        WHEN 'process' THEN ['notification', 'partner_uri', 'snapshot_ts', 'container', 'folder', 'blob_path',
                             'target_type', 'segment_index', 'total_segments', 'partition_count'] END AS fields
    FROM parsed
), offences AS (
    SELECT message_id, field
    FROM (SELECT message_id, j, unnest(fields) AS field FROM required)
    WHERE coalesce((j -> field)::VARCHAR, 'null') IN ('null', '""', '[]')
       OR field IN ('expected_blocks', 'total_segments', 'partition_count') AND try_cast(j ->> field AS INT) < 1
       OR field = 'segment_index' AND try_cast(j ->> field AS INT) < 0
    UNION ALL
    SELECT message_id, 'scope_id' FROM parsed WHERE stage = 'process' AND (j ->> 'scope_id') = ''
)
SELECT r.* EXCLUDE (fields),
       CASE WHEN fields IS NULL THEN ['stage'] WHEN j IS NULL THEN ['body']
           ELSE coalesce(offending, []) END AS problems,
       len(problems) = 0 AS is_valid,
       if(stage = 'block_copy', j ->> 'resource_type', j -> 'notification' ->> 'resource_type') AS body_type,
       lower(body_type) AS type_key,
       try_cast(j ->> 'segment_index' AS INT) AS segment_index
FROM required r LEFT JOIN (SELECT message_id, list(field ORDER BY field) AS offending FROM offences GROUP BY ALL)
    USING (message_id)
