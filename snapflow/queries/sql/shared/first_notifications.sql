SELECT * FROM distinct_notifications QUALIFY message_id = min(message_id) OVER (PARTITION BY snapshot_id)
