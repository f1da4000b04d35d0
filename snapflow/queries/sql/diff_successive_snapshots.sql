WITH pairs AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY resource_id ORDER BY event_ts, snapshot_id)
               AS previous_snapshot_id
    FROM first_notifications WHERE resource_id IS NOT NULL AND snapshot_id IN (SELECT snapshot_id FROM resource_records)
    QUALIFY previous_snapshot_id IS NOT NULL
), resources AS (
    SELECT snapshot_id AS holder, lower(repaired) AS resource_key, resource.properties AS text
    FROM resource_records JOIN repaired_ids ON given = resource_id WHERE given != ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY snapshot_id, lower(repaired))
), compared AS (
    SELECT snapshot_id, CASE WHEN older.holder IS NULL THEN 'added' WHEN newer.holder IS NULL THEN 'removed'
                             WHEN newer.text IS DISTINCT FROM older.text THEN 'changed' ELSE 'unchanged' END AS kind
    FROM (FROM pairs JOIN resources ON holder = snapshot_id) newer
    FULL JOIN (FROM pairs JOIN resources ON holder = previous_snapshot_id) older USING (snapshot_id, resource_key)
)
SELECT snapshot_id, previous_snapshot_id,
       count(*) FILTER (kind = 'added') AS added, count(*) FILTER (kind = 'removed') AS removed,
       count(*) FILTER (kind = 'changed') AS changed, count(*) FILTER (kind = 'unchanged') AS unchanged
FROM pairs LEFT JOIN compared USING (snapshot_id) GROUP BY ALL
