WITH RECURSIVE descent AS (
    SELECT message_id, message_id AS root_message_id, 0 AS replay_depth, enqueued_at AS root_at,
           if(replay_of IS NULL, 'whole', 'purged') AS lineage
    FROM distinct_messages WHERE replay_of IS NULL OR replay_of NOT IN (SELECT message_id FROM queue_messages)
    UNION ALL
    SELECT m.message_id, root_message_id, replay_depth + 1, root_at, lineage
    FROM descent d JOIN distinct_messages m ON m.replay_of = d.message_id
)
SELECT message_id, root_message_id, replay_depth, epoch_us(enqueued_at) - epoch_us(root_at) AS age_us,
       coalesce(lineage, 'cycle') AS lineage
FROM distinct_messages LEFT JOIN descent USING (message_id)
