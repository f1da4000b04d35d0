SELECT snapshot_id, partition_id, scope_type,
       (row_number() OVER (PARTITION BY snapshot_id ORDER BY partition_id, scope_type) - 1)::INT AS group_no,
       count(*) OVER (PARTITION BY snapshot_id) + 1 AS n,
       count(*) AS record_count, min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM ingested_records GROUP BY snapshot_id, partition_id, scope_type
