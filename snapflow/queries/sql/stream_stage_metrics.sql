SELECT to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS hour_start, stage, coalesce(outcome, 'lost') AS outcome,
       count(*) AS attempt_count, count(*) FILTER (attempt > 1) AS retry_count,
       sum(epoch_us(finished_at) - epoch_us(started_at))::BIGINT AS total_us,
       max(epoch_us(finished_at) - epoch_us(started_at)) AS max_us
FROM judged_attempts GROUP BY ALL
