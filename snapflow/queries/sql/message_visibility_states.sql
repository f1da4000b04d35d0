SELECT message_id, stage, visible_at, expires_at, message_state FROM message_states WHERE NOT is_notification
