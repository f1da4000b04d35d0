WITH proposed AS (
    SELECT resource_type AS type_key, try_cast(setting_value AS INT) AS wanted
    FROM entries_in_force WHERE setting = 'partition_count'
), moved AS (
    SELECT *, if(wanted > 0, wanted, partition_count) AS new_count,
           (scope_hash * new_count // 4294967296)::INT AS new_partition
    FROM ingested_records LEFT JOIN proposed USING (type_key)
)
SELECT type_key AS resource_type, partition_id AS old_partition, new_partition, new_count, count(*) AS record_count,
       count(DISTINCT scope_id) AS scope_count, partition_id != new_partition AS is_moved
FROM moved GROUP BY ALL
