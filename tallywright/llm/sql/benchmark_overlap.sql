WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
item_places AS (
    SELECT id, words, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS first_word
    FROM texts WHERE side = 'item' AND len(words) > 0),
item_windows AS (
    SELECT DISTINCT id AS item_id, width, array_to_string(words[first_word:first_word + width - 1], ' ') AS passage
    FROM item_places),
document_places AS (
    SELECT id, words, width, unnest(range(1, len(words) - width + 2)) AS first_word
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
          FROM texts WHERE side = 'document')),
hit_words AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + i.width)) AS word
    FROM document_places d
    JOIN item_windows i ON array_to_string(words[first_word:first_word + d.width - 1], ' ') = passage),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE side = 'document'
