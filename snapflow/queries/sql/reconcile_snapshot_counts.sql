SELECT snapshot_id, coalesce(type_key, '') AS resource_type, count(*) AS total,
       count(*) FILTER (fate = 'unconfigured') AS unconfigured, count(*) FILTER (fate = 'filtered') AS filtered,
       count(*) FILTER (fate = 'invalid') AS invalid, count(*) FILTER (fate = 'ingested') AS ingested
FROM judged_records GROUP BY ALL
