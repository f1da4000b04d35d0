WITH RECURSIVE hashes AS (
    SELECT type_key, scope_hash, count(*) AS records, sum(count(*)) OVER (PARTITION BY type_key) AS total
    FROM ingested_records GROUP BY type_key, scope_hash
), ranges AS (
    SELECT type_key, total, 0::BIGINT AS range_start, 4294967296 AS width, 0 AS depth,
           sum(records)::BIGINT AS record_count, count(*) AS hash_count
    FROM hashes GROUP BY type_key, total
    UNION ALL
    SELECT r.type_key, r.total, scope_hash - scope_hash % (width // 2), width // 2, depth + 1, sum(records), count(*)
    FROM ranges r JOIN hashes h ON h.type_key = r.type_key AND scope_hash BETWEEN range_start
        AND range_start + width - 1
    WHERE record_count * 16 > r.total AND hash_count > 1
    GROUP BY ALL
)
SELECT type_key AS resource_type, range_start, range_start + width AS range_end, depth, record_count, hash_count
FROM ranges WHERE record_count * 16 <= total OR hash_count = 1
