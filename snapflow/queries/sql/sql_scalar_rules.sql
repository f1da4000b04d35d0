SELECT record_id, repaired AS resource_id, ('0x' || left(md5(lower(r.home_tenant)), 1))::INT AS tenant_range,
       container, blob_path, regexp_replace(data_uri, '([?&][sS][iI][gG]=)[^&#''" \x09-\x0D]*', '\1***', 'g')
           AS safe_uri
FROM resource_records r LEFT JOIN repaired_ids ON given = r.resource_id
LEFT JOIN (FROM located_notifications SEMI JOIN first_notifications USING (message_id)) USING (snapshot_id)
