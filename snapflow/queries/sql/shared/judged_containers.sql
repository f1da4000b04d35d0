WITH containers AS (
    SELECT shard_index, container, count(*) AS blob_count, sum(size_bytes)::BIGINT AS size_bytes,
           try_strptime(right(container, 10), '%Y%m%d%H') AS hour
    FROM stored_blobs GROUP BY shard_index, container
)
SELECT DISTINCT c.shard_index, container, snapshot_name,
       if(snapshot_name IS NULL, NULL, to_timestamp(epoch(hour))) AS stamp,
       CASE WHEN snapshot_name IS NULL THEN 'foreign' WHEN hour < TIMESTAMP '2025-03-05 12:00:00' THEN 'removed'
            ELSE 'kept' END AS verdict,
       blob_count, size_bytes
FROM containers c LEFT JOIN type_settings s
  ON s.shard_index = c.shard_index AND year(hour) > 0
 AND container = 'snap-' || snapshot_name || '-' || strftime(hour, '%Y%m%d%H')
