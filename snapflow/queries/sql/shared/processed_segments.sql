SELECT snapshot_id, segment_index, enqueued_at,
       array_to_string([if(list_has_any(string_split(name, '/'), ['', '.', '..']), '~' || md5(name), name)
                        FOR name IN [j ->> 'container', j ->> 'folder']], '/') AS home,
       (j ->> 'partition_count')::INT AS partition_count, process_spread_s AS horizon, allowed_tenants
FROM guarded_segments JOIN type_settings ON resource_type = type_key
ANTI JOIN (FROM queued_segment_lines JOIN line_pieces USING (line_id) WHERE NOT is_sound)
    USING (snapshot_id, segment_index)
WHERE outcome = 'process' AND process_spread_s > 0
