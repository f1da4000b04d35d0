SELECT type_key AS resource_type, partition_id, scope_type, count(*) AS record_count,
       count(DISTINCT scope_id) AS scope_count
FROM ingested_records GROUP BY ALL
