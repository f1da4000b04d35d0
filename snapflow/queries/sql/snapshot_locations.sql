SELECT message_id, container, file_name, folder, blob_path FROM located_notifications
