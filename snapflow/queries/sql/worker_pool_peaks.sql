WITH timed AS (
    FROM judged_attempts WHERE worker IS NOT NULL AND finished_at > started_at
), levels AS (
    SELECT *, sum(step) OVER in_time AS running, epoch_us(lead(moment) OVER in_time) - epoch_us(moment) AS lasts_us
    FROM (SELECT worker, stage, worker_limit, started_at AS moment, 1 AS step FROM timed
          UNION ALL SELECT worker, stage, worker_limit, finished_at, -1 FROM timed)
    WINDOW in_time AS (PARTITION BY worker, stage ORDER BY moment)
)
SELECT worker, stage, count(*) // 2 AS attempt_count, max(running)::BIGINT AS peak,
       first(moment ORDER BY running DESC, moment) AS peak_at, (sum(lasts_us) FILTER (running > 0))::BIGINT AS busy_us,
       peak > worker_limit AS over_limit
FROM levels GROUP BY worker, stage, worker_limit
