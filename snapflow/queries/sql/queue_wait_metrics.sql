WITH waits AS (
    SELECT stage, floor(epoch(visible_at)) AS second_no,
           ((SELECT min(epoch_us(started_at)) FROM delivery_attempts a WHERE a.message_id = e.message_id)
            - epoch_us(visible_at)) AS wait_us
    FROM envelopes e WHERE NOT is_notification
)
SELECT stage, to_timestamp(floor(second_no / 3600) * 3600) AS hour_start, count(*) AS released,
       count(*) - count(wait_us) AS untried, max(in_second) AS peak_per_second,
       min(wait_us) / 1e6 AS min_wait_s, avg(wait_us) / 1e6 AS avg_wait_s, max(wait_us) / 1e6 AS max_wait_s
FROM (SELECT *, count(*) OVER (PARTITION BY stage, second_no) AS in_second FROM waits)
GROUP BY ALL
