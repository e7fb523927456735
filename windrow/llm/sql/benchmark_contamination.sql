WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest(list_transform(range(len(words) - width + 1),
            lambda place: array_to_string(words[place + 1 : place + width], ' '))) AS passage
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT doc.id,
        len(list_distinct(flatten(list(range(doc.start, doc.start + doc.width))))) AS n_hit,
        list_sort(list(DISTINCT item.id::VARCHAR)) AS items
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
