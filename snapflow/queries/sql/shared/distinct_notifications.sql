SELECT DISTINCT ON (message_id) *, lower(resource_type) AS type_key FROM notifications
