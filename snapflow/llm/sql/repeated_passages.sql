WITH
words AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 48)) AS start,
           unnest([array_to_string(w[i:i + 49], ' ') FOR i IN range(1, len(w) - 48)]) AS run
    FROM words),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
