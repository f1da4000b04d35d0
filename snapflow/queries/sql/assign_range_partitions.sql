SELECT record_id, snapshot_id, type_key AS resource_type, scope_type, scope_id, scope_hash, partition_id
FROM ingested_records
