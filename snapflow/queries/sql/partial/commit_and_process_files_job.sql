-- DuckDB has no CRC-32, so the files themselves are compared.
WITH staged AS (
    SELECT snapshot_id, block_name, arg_max(hex(content), block_pos) AS digits FROM block_contents GROUP BY ALL
), committed AS (
    SELECT snapshot_id, unhex(string_agg(digits, '' ORDER BY block_pos)) AS file
    FROM source_blocks JOIN staged USING (snapshot_id, block_name) GROUP BY ALL
), sources AS (
    SELECT snapshot_id, encode(string_agg(line_text || chr(10), '' ORDER BY line_id)) AS source
    FROM snapshot_lines GROUP BY ALL
), tallies AS (
    SELECT snapshot_id, count(home) AS finished, count(*) - count(home) AS failed, sum(records)::BIGINT AS records
    FROM guarded_segments LEFT JOIN processed_segments USING (snapshot_id, segment_index)
    LEFT JOIN (SELECT snapshot_id, segment_index, sum(record_count) AS records FROM processed_files GROUP BY ALL)
        USING (snapshot_id, segment_index)
    WHERE outcome = 'process' GROUP BY ALL
)
SELECT snapshot_id, octet_length(file) AS file_bytes, octet_length(source) AS source_bytes, file = source AS is_intact,
       if(is_intact, coalesce(finished, 0), NULL) AS new_segments,
       if(is_intact, coalesce(failed, 0), NULL) AS failed_segments,
       if(is_intact, coalesce(records, 0), NULL) AS published_records
FROM committed JOIN sources USING (snapshot_id) LEFT JOIN tallies USING (snapshot_id)
