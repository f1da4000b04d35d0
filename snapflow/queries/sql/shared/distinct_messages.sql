SELECT DISTINCT ON (message_id) * FROM queue_messages
