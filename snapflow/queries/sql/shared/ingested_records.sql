SELECT *,
       ('0x' || left(md5(scope_id), 8))::BIGINT AS scope_hash,
       (scope_hash * partition_count // 4294967296)::INT AS partition_id
FROM judged_records WHERE fate = 'ingested'
