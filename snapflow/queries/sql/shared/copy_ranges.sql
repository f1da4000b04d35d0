SELECT message_id, (entry_no - 1)::INT AS entry_no, snapshot_id, entry ->> 'name' AS block_name,
       (entry ->> 'start_offset')::BIGINT AS start_offset, (entry ->> 'size')::BIGINT AS size_bytes,
       body_type AS resource_type, j ->> 'container' AS container, j ->> 'blob_path' AS blob_path,
       try_cast(j ->> 'snapshot_ts' AS TIMESTAMPTZ) AS snapshot_ts,
       coalesce((j ->> 'version')::INT, 1) AS message_version
FROM (SELECT *, unnest(j -> '$.blocks[*]') AS entry, generate_subscripts(j -> '$.blocks[*]', 1) AS entry_no
      FROM checked_messages WHERE stage = 'block_copy' AND is_valid)
