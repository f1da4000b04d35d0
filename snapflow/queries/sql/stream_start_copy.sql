SELECT snapshot_id, count(*) AS copy_messages, count(DISTINCT batch_no) AS batch_count,
       sum(size_bytes)::BIGINT AS file_bytes, max(delay_s) AS last_delay_s,
       sum(len(block_names))::BIGINT AS expected_blocks, 1::BIGINT AS await_messages
FROM planned_copies GROUP BY snapshot_id
