SELECT * EXCLUDE (payload, is_notification) FROM failed_messages WHERE is_notification
