SELECT r.type_key AS resource_type, lower(repaired) AS resource_key, record_id, snapshot_id, event_ts,
       min(event_ts) OVER (PARTITION BY r.type_key, lower(repaired)) AS first_seen_ts,
       scope_id, partition_id, resource.properties AS properties_text
FROM ingested_records r JOIN first_notifications USING (snapshot_id) JOIN repaired_ids ON given = r.resource_id
WHERE given != ''
QUALIFY row_number() OVER (PARTITION BY r.type_key, lower(repaired) ORDER BY event_ts DESC, record_id DESC) = 1
