SELECT line_id, snapshot_id, line_no, start_byte, line_text
FROM placed_lines WHERE line_id IN (SELECT line_id FROM line_pieces WHERE NOT is_sound)
