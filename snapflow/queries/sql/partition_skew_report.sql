WITH weighed AS (
    SELECT snapshot_id, type_key, partition_count, partition_id, scope_id,
           count(DISTINCT partition_id) OVER (PARTITION BY snapshot_id, type_key) AS used_partitions,
           count(*) OVER (PARTITION BY snapshot_id, type_key) AS record_count,
           count(*) OVER (PARTITION BY snapshot_id, type_key, partition_id) AS in_partition,
           count(*) OVER (PARTITION BY snapshot_id, type_key, scope_id) AS in_scope
    FROM ingested_records
)
SELECT snapshot_id, type_key AS resource_type, partition_count, used_partitions, record_count,
       partition_id AS top_partition, in_partition AS top_partition_records, scope_id AS top_scope_id,
       in_scope AS top_scope_records, in_partition * partition_count / record_count AS skew
FROM weighed
QUALIFY row_number() OVER (PARTITION BY snapshot_id, type_key ORDER BY in_partition DESC, partition_id, in_scope DESC,
    scope_id) = 1
