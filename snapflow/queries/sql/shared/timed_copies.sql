SELECT message_id, count(*)::INT AS block_count, sum(size_bytes)::BIGINT AS size_bytes, actual_s,
       enqueued_at < TIMESTAMPTZ '2025-03-08 00:00:00+00' AS is_early
FROM copy_ranges JOIN distinct_messages USING (message_id)
JOIN (SELECT message_id, first(epoch_us(finished_at) - epoch_us(started_at) ORDER BY attempt) / 1e6 AS actual_s
      FROM judged_attempts WHERE is_ok GROUP BY ALL) USING (message_id)
WHERE actual_s > 0 GROUP BY ALL
