SELECT snapshot_id, (row_number() OVER (PARTITION BY snapshot_id ORDER BY record_id))::INT AS sample_no,
       record_id, resource_id, count(*) OVER (PARTITION BY snapshot_id) AS invalid_count
FROM judged_records WHERE fate = 'invalid'
QUALIFY sample_no <= 100
