SELECT message_id, message_type, snapshot_id, payload FROM failed_messages WHERE NOT is_notification
