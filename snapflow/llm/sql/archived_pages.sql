WITH
payloads AS (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex FROM pages),
grouped AS (SELECT *, unhex(hex)::BIT::VARCHAR AS bits, max(page_id) OVER (PARTITION BY hex) AS response FROM payloads)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)], '')
           AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to,
       'ok' AS status
FROM grouped
