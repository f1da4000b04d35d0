SELECT message_id, stage, is_valid, problems FROM checked_messages
