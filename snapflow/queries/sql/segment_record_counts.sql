SELECT snapshot_id, segment_index, type_key AS resource_type, count(fate) AS total,
       count(*) FILTER (fate = 'filtered') AS filtered, count(*) FILTER (fate = 'invalid') AS invalid,
       count(*) FILTER (fate = 'ingested') AS ingested,
       coalesce((list(resource_id ORDER BY line_id, doc_no) FILTER (fate = 'invalid'))[:100], []) AS invalid_ids
FROM processed_segments JOIN guarded_segments USING (snapshot_id, segment_index)
LEFT JOIN processed_documents USING (snapshot_id, segment_index)
WHERE outcome = 'process'
GROUP BY snapshot_id, segment_index, type_key
