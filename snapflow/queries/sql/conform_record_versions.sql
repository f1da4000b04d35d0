SELECT line_id, doc_no, if(schema_version = '5.0', 'v5', 'v3') AS schema_used, d.resource_id,
       j ->> '$.resource.api_version' AS api_version,
       from_json(j -> '$.resource.zones', '["VARCHAR"]') AS zones,
       if(json_type(j, '$.resource.tags') = 'OBJECT', len(json_keys(j, '$.resource.tags')), NULL)::INT AS tag_count,
       if(schema_version = '5.0' AND json_type(j, '$.additional') = 'OBJECT', list_sort(json_keys(j, '$.additional')),
           NULL)
           AS additional_keys
FROM line_documents d JOIN first_notifications USING (snapshot_id) JOIN type_settings s ON s.resource_type = type_key
WHERE schema_version IS NOT NULL
