SELECT snapshot_id, partition_id, scope_type, resource_id AS scope_id, client_tenant AS resource_home_tenant,
       'skipped' AS tags_lookup, 'fanout' AS internal_source, resource_type, event_action, provider, event_ts,
       correlation_id, home_tenant, delay_s,
       TIMESTAMPTZ '2025-03-12 00:00:00+00' + to_seconds(delay_s) AS visible_at,
       TIMESTAMPTZ '2025-03-14 00:00:00+00' AS expires_at
FROM paced_groups
