WITH
texts AS (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents),
words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts),
widths AS (SELECT DISTINCT least(len(w), 10) AS width FROM words WHERE is_item AND len(w) > 0),
runs AS (
    SELECT is_item, id, width, unnest(range(1, len(w) - width + 2)) AS start,
           unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS run
    FROM words JOIN widths ON NOT is_item OR width = least(len(w), 10)),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM runs doc JOIN runs item USING (run) WHERE item.is_item AND NOT doc.is_item)
SELECT id AS doc_id, len(w) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM words LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY 1, 2
