WITH cut AS (
    SELECT n.*, snapshot_name,
           nullif(regexp_extract(regexp_extract(data_uri, '^[^?#]*'), '(?s)^[A-Za-z]+://[^/]+(/.*)?/([^/]*)$', 2), '')
               AS last_segment
    FROM distinct_notifications n LEFT JOIN type_settings s ON s.resource_type = type_key
), named AS (
    SELECT *, CASE WHEN contains(regexp_replace(last_segment, '%[0-9A-Fa-f]{2}', '-', 'g'), '%') THEN last_segment
                   ELSE coalesce(try(url_decode(last_segment)), last_segment) END AS file_name
    FROM cut
)
SELECT *,
       'snap-' || snapshot_name || '-'
           || strftime(make_timestamp(epoch_us(event_ts) + utc_offset_min * 60000000::BIGINT), '%Y%m%d%H') AS container,
       regexp_replace(file_name, '\.[^.]*$', '') AS folder,
       folder || '/' || file_name AS blob_path
FROM named
