WITH files AS (
    SELECT snapshot_id, segment_index, (scope_hash * partition_count // 4294967296)::INT AS partition_id, scope_type,
           home, horizon, list(repaired_id ORDER BY line_id, doc_no) AS ids
    FROM processed_segments JOIN queued_segment_lines USING (snapshot_id, segment_index)
    JOIN scoped_documents USING (snapshot_id, line_id)
    WHERE scope_type IS NOT NULL
      AND (allowed_tenants IS NULL OR list_contains([lower(t) FOR t IN allowed_tenants], lower(home_tenant)))
    GROUP BY ALL
)
SELECT snapshot_id, segment_index, partition_id, scope_type,
       format('{}/{}/{}/data_{}.json', home, partition_id, scope_type, segment_index) AS file_path,
       len(ids) AS record_count, ids[1] AS first_resource_id, ids[-1] AS last_resource_id,
       i // (1 + n // horizon) * (1 + horizon // n) AS delay_s
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, segment_index ORDER BY partition_id, scope_type) - 1 AS i,
             count(*) OVER (PARTITION BY snapshot_id, segment_index) + 1 AS n FROM files)
