SELECT line_id, doc_no, snapshot_id, j,
       j ->> 'resource_id' AS resource_id,
       j ->> 'home_tenant' AS home_tenant,
       j ->> 'resource_home_tenant' AS resource_home_tenant,
       (j ->> 'is_builtin')::BOOLEAN AS is_builtin
FROM (SELECT *, if(is_sound, piece, NULL)::JSON AS j FROM line_pieces) JOIN snapshot_lines USING (line_id)
WHERE is_sound
