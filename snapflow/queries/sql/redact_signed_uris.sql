SELECT origin, message_id, attempt,
       regexp_replace(text, '([?&][sS][iI][gG]=)[^&#''" \x09-\x0D]*', '\1***', 'g') AS safe_text,
       len(regexp_extract_all(text, '[?&][sS][iI][gG]=[^&#''" \x09-\x0D]*'))::INT AS hidden_count
FROM (SELECT 'notification' AS origin, message_id, 0 AS attempt, data_uri AS text FROM notifications
      UNION SELECT 'attempt', message_id, attempt, error_text FROM delivery_attempts)
WHERE text IS NOT NULL
