SELECT message_type AS stage, dimension, dimension_ts, count(*) AS failures,
       count(DISTINCT snapshot_id) AS snapshot_count
FROM failed_messages GROUP BY ALL
