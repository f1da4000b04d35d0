SELECT * EXCLUDE (is_notification) FROM failed_messages WHERE NOT is_notification
