WITH folders AS (
    SELECT shard_index, container, folder, count(DISTINCT snapshot_id) AS snapshot_count, count(*) AS message_count,
           first(snapshot_id ORDER BY received_ts, message_id) AS first_snapshot_id, list(DISTINCT snapshot_id) AS ids
    FROM located_notifications JOIN type_settings s ON s.resource_type = type_key
    WHERE shard_index IS NOT NULL AND container IS NOT NULL AND folder IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (ids), list_sort([id FOR id IN ids IF id != first_snapshot_id]) AS hidden_snapshot_ids
FROM folders WHERE snapshot_count > 1
