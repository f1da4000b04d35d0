WITH written AS (
    SELECT shard_index, j ->> 'container' AS container, file_path[length(container) + 2:] AS blob_path, record_count
    FROM processed_files JOIN guarded_segments USING (snapshot_id, segment_index)
    JOIN type_settings ON resource_type = type_key
    WHERE outcome = 'process'
), listing AS (
    SELECT shard_index, container, blob_path FROM stored_blobs
    UNION SELECT shard_index, container, unnest([blob_path, blob_path[:-6] || '_meta.json']) FROM written
)
SELECT shard_index, container, verdict, coalesce(files, 0) AS written_files, listed_blobs,
       if(verdict = 'removed', 0, listed_blobs) AS remaining_blobs,
       if(verdict = 'removed', 0, coalesce(records, 0))::BIGINT AS remaining_records
FROM judged_containers
JOIN (SELECT shard_index, container, count(*) AS listed_blobs FROM listing GROUP BY ALL) USING (shard_index, container)
LEFT JOIN (SELECT shard_index, container, count(*) AS files, sum(record_count) AS records FROM written GROUP BY ALL)
    USING (shard_index, container)
