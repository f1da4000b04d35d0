SELECT DISTINCT ON (message_id, attempt) *,
       coalesce(finished_at, started_at) AS ended_at,
       coalesce(outcome = 'ok', false) AS is_ok,
       coalesce(attempt >= max_attempts, false) AS is_last
FROM delivery_attempts LEFT JOIN stage_policies USING (stage)
