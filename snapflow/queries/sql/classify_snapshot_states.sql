SELECT snapshot_id, CASE
    WHEN snapshot_id IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'segments_queued') THEN 'queued'
    WHEN snapshot_id IN (SELECT snapshot_id FROM progress_markers WHERE marker = 'copy_completed') THEN 'copy_marked'
    WHEN snapshot_id IN (SELECT snapshot_id FROM stored_blobs WHERE blob_kind = 'copy') THEN 'file_exists'
    WHEN staged IS NULL THEN 'nothing_staged' WHEN staged < expected_blocks THEN 'incomplete'
        ELSE 'ready' END AS copy_state,
    expected_blocks, coalesce(staged, 0) AS staged_names
FROM (SELECT snapshot_id, count(*) AS expected_blocks FROM source_blocks GROUP BY ALL)
LEFT JOIN (SELECT snapshot_id, count(DISTINCT block_name) AS staged FROM staged_blocks GROUP BY ALL) USING (snapshot_id)
