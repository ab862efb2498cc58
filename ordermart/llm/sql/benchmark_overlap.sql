WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
items AS (
    SELECT id, words, least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
),
grams AS (
    SELECT id::VARCHAR AS item,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS gram
    FROM items
),
windows AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS gram
    FROM texts, (SELECT DISTINCT width FROM items)
    WHERE NOT is_item
),
found AS (
    SELECT id, count(DISTINCT place) AS hits, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT id, item, unnest(range(start, start + width)) AS place FROM windows JOIN grams USING (gram))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
