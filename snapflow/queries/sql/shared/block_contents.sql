WITH pieces AS (
    SELECT b.snapshot_id, block_pos, line_id,
           greatest(start_byte, start_offset) AS first_byte,
           least(start_byte + line_bytes, start_offset + size_bytes) AS end_byte,
           substr(hex(encode(line_text || chr(10))), 2 * (first_byte - start_byte) + 1, 2 * (end_byte - first_byte))
               AS digits
    FROM placed_blocks b JOIN placed_lines l
      ON l.snapshot_id = b.snapshot_id AND start_byte < start_offset + size_bytes
          AND start_offset < start_byte + line_bytes
)
SELECT snapshot_id, block_pos, block_name, start_offset,
       unhex(coalesce(string_agg(digits, '' ORDER BY line_id), '')) AS content
FROM placed_blocks LEFT JOIN pieces USING (snapshot_id, block_pos)
WHERE snapshot_id IN (SELECT snapshot_id FROM snapshot_lines)
GROUP BY ALL
