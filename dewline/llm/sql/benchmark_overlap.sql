WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
words AS (
    SELECT is_item, id, row, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
ahead AS (
    SELECT is_item, id, place, list(word) OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words
),
item_windows AS (
    SELECT id AS item_id, len(next_words) AS size, array_to_string(next_words, ' ') AS passage
    FROM ahead
    WHERE is_item AND (place = 1 OR len(next_words) = 10)
),
document_windows AS (
    SELECT id AS doc_id, place, size, array_to_string(next_words[1:size], ' ') AS passage
    FROM ahead, (SELECT DISTINCT size FROM item_windows)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM document_windows JOIN item_windows USING (size, passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id AS doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
