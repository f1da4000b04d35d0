SELECT message_id, attempt, stage,
       CASE WHEN max_attempts IS NULL THEN 'no_policy' WHEN is_last THEN 'poison' ELSE 'retry' END AS route,
       if(route = 'retry', least(backoff_max_s, (pow(2, least(attempt, 100)) - 1) * backoff_delta_s), NULL)::BIGINT
           AS backoff_s,
       ended_at + to_seconds(backoff_s) AS next_visible_at,
       outcome IS DISTINCT FROM 'not_ready' AS is_error
FROM judged_attempts WHERE NOT is_ok
