WITH pieces AS (
    SELECT update_id, effective_from, setting, unnest(pieces) AS piece,
           (generate_subscripts(pieces, 1) - 1)::INT AS entry_no
    FROM (SELECT *, [p FOR p IN string_split(setting_text, ';') IF trim(p, ' ') != ''] AS pieces FROM setting_updates)
), halves AS (
    SELECT *, nullif(lower(trim(regexp_extract(piece, '^([^:]*):', 1), ' ')), '') AS resource_type,
           trim(regexp_extract(piece, '(?s)^[^:]*:(.*)$', 1), ' ') AS raw
    FROM pieces
), faults AS (
    SELECT *, CASE
        WHEN setting IN ('enabled_copy', 'enabled_process') THEN if(lower(raw) IN ('true', 'false'), lower(raw), NULL)
        WHEN setting IN ('partition_count', 'segment_mb', 'routing_type', 'blocks_per_message', 'batch_limit',
                         'copy_timeout_s', 'copy_spread_s', 'process_spread_s', 'shard_index')
            THEN if(regexp_full_match(raw, '[+-]?[0-9]+'),
                    try_cast(raw AS INT)::BIGINT * if(setting = 'segment_mb', 1048576, 1), NULL)::VARCHAR
        WHEN setting = 'allowed_tenants'
            THEN coalesce(array_to_string([lower(trim(t, ' ')) FOR t IN string_split(raw, ',') IF trim(t, ' ') != ''],
                ','), '')
        ELSE raw END AS canonical,
        CASE WHEN resource_type IS NULL THEN 'syntax'
             WHEN count(*) OVER (PARTITION BY update_id, setting, resource_type) > 1 THEN 'duplicate'
             WHEN canonical IS NULL THEN 'value' END AS fault
    FROM halves
)
SELECT update_id, setting, entry_no, resource_type, if(fault IS NULL, canonical, NULL) AS setting_value, fault,
       bool_and(fault IS NULL) OVER (PARTITION BY update_id) AS update_accepted
FROM faults
