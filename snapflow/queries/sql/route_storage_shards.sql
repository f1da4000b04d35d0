SELECT stage,
       CASE WHEN shard_index IS NULL THEN 'missing_config' WHEN shard_index BETWEEN 0 AND 3 THEN 'store' || shard_index
            ELSE 'bad_shard' END AS destination,
       count(*) AS message_count, count(DISTINCT snapshot_id) AS snapshot_count, count(DISTINCT type_key) AS type_count
FROM (SELECT 'start_copy' AS stage, snapshot_id, type_key FROM distinct_notifications
      UNION ALL SELECT stage, snapshot_id, type_key FROM checked_messages WHERE is_valid)
LEFT JOIN type_settings ON resource_type = type_key
GROUP BY ALL
