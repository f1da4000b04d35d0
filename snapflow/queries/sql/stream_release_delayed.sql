SELECT message_id, stage, enqueued_at + to_seconds(delay_s) AS release_at,
       CASE WHEN ttl_s <= delay_s THEN 'never' WHEN release_at <= TIMESTAMPTZ '2025-03-09 12:00:00+00' THEN 'released'
            ELSE 'held' END AS release_state,
       CASE WHEN release_state = 'released' THEN if(release_at <= TIMESTAMPTZ '2025-03-09 11:50:00+00', 1, 2) END
           AS release_round
FROM distinct_messages
