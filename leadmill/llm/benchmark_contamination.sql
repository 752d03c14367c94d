WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
sized AS (
    SELECT is_item, id, words, least(len(words), 13) AS size
    FROM worded
    WHERE is_item AND len(words) > 0
    UNION ALL
    SELECT is_item, id, words, unnest(
        (SELECT list(DISTINCT least(len(words), 13)) FROM worded WHERE is_item AND len(words) > 0)
    )
    FROM worded
    WHERE NOT is_item
),
windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS place, unnest(
        list_transform(
            range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
        )
    ) AS spelled
    FROM sized
),
hit_words AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS place
    FROM windows d
    JOIN windows b ON b.spelled = d.spelled
    WHERE b.is_item AND NOT d.is_item
),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM hit_words
    GROUP BY id
)
SELECT
    w.id AS doc_id,
    len(words) AS n_words,
    coalesce(h.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * h.n_hit >= len(words), false) AS contaminated
FROM worded w
LEFT JOIN hits h ON h.id = w.id
WHERE NOT is_item
