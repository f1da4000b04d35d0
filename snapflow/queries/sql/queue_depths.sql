WITH waiting AS (
    SELECT message_id FROM judged_attempts
    WHERE NOT is_ok AND attempt < max_attempts AND ended_at <= TIMESTAMPTZ '2025-03-09 12:00:00+00'
      AND ended_at + to_seconds(least(backoff_max_s, (pow(2, least(attempt, 100)) - 1) * backoff_delta_s))
          > TIMESTAMPTZ '2025-03-09 12:00:00+00'
), replayed AS (
    SELECT replay_of FROM queue_messages WHERE replay_of IS NOT NULL AND enqueued_at <= TIMESTAMPTZ '2025-03-09 12:00:00+00'
), gauged AS (
    SELECT stage, visible_at,
           CASE WHEN message_state = 'due' AND message_id IN (FROM waiting) THEN 'backing_off'
                WHEN message_state = 'poisoned' AND message_id IN (FROM replayed) THEN 'replayed'
                ELSE message_state END AS state
    FROM message_states
)
SELECT stage, count(*) FILTER (state = 'due') AS due, count(*) FILTER (state = 'backing_off') AS backing_off,
       count(*) FILTER (state = 'delayed') AS delayed, count(*) FILTER (state = 'expired') AS expired,
       count(*) FILTER (state = 'poisoned') AS poisoned,
       max(epoch_us(TIMESTAMPTZ '2025-03-09 12:00:00+00') - epoch_us(visible_at)) FILTER (state = 'due') AS longest_wait_us
FROM gauged GROUP BY stage
