WITH spans AS (
    SELECT stage, enqueued_at, least(expires_at, (SELECT min(ended_at) FROM judged_attempts a
                                                  WHERE a.message_id = e.message_id AND (is_ok OR is_last))) AS gone_at
    FROM envelopes e
), hours AS (
    SELECT stage, to_timestamp(floor(epoch(moment) / 3600) * 3600) AS hour_start,
           count(*) FILTER (enters) AS entered, count(*) FILTER (NOT enters) AS departed
    FROM (SELECT stage, enqueued_at AS moment, true AS enters FROM spans
          UNION ALL SELECT stage, greatest(enqueued_at, gone_at), false FROM spans WHERE gone_at IS NOT NULL)
    GROUP BY ALL
)
SELECT *, (sum(entered - departed) OVER (PARTITION BY stage ORDER BY hour_start))::BIGINT AS depth FROM hours
