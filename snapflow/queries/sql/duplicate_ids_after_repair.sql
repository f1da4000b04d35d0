SELECT snapshot_id, lower(repaired) AS resource_key, count(*) AS record_count,
       count(DISTINCT resource_id) AS spelling_count,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       count(DISTINCT [resource.properties]) > 1 AS has_conflict
FROM resource_records JOIN repaired_ids ON given = resource_id WHERE given != ''
GROUP BY ALL HAVING count(*) > 1
