-- A line is cut wherever the depth of braces outside strings returns to zero.
WITH tokens AS (
    SELECT line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n
    FROM (SELECT line_id, regexp_extract_all(line_text, '(?:"(?:[^"\\]|\\.)*"|[^"{}])+|["{}]') AS tokens
        FROM snapshot_lines)
), depths AS (
    SELECT *, token = '}' AND sum((token = '{')::INT - (token = '}')::INT) OVER (PARTITION BY line_id ORDER BY n) = 0
               AS closes
    FROM tokens
), pieces AS (
    SELECT line_id, doc_no::INT AS doc_no, trim(string_agg(token, '' ORDER BY n), ' ' || chr(9) || chr(13)) AS piece
    FROM (SELECT *, sum(closes::INT) OVER (PARTITION BY line_id ORDER BY n) - closes::INT AS doc_no FROM depths)
    GROUP BY ALL
)
SELECT *, bool_and(starts_with(piece, '{') AND json_valid(piece)
                   AND NOT regexp_matches(regexp_replace(piece, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf'))
              OVER (PARTITION BY line_id) AS is_sound
FROM pieces WHERE piece != ''
