SELECT DISTINCT message_id, snapshot_id, resource_type, data_uri, event_ts, received_ts FROM notifications
