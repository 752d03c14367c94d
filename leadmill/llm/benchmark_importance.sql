WITH texts AS (
    SELECT true AS is_target, NULL AS doc_id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
words AS (
    SELECT is_target, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
),
-- CRC-32, one bit at a time: every eighth step takes in the next byte.
buckets AS (
    SELECT word, xor(list_reduce(
        [4294967295::BIGINT] || [
            if(i % 8 = 0, ('0x' || substr(hex(word), i // 8 * 2 + 1, 2))::BIGINT, 0)
            FOR i IN range(8 * strlen(word))
        ],
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
    ), 4294967295) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words)
),
features AS (SELECT is_target, doc_id, bucket FROM words JOIN buckets USING (word)),
counts AS (
    SELECT bucket, count_if(is_target)::DOUBLE AS t, count_if(NOT is_target)::DOUBLE AS s
    FROM features
    GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM counts
),
weights AS (
    SELECT doc_id, count(gain) AS n_features,
        coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
),
scores AS (
    SELECT *, n_features >= 20 AS eligible, weight + floor(-1000 * ln(-ln(
        (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296
    )))::BIGINT AS score
    FROM weights
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
        10 * count(*) OVER (PARTITION BY eligible) // 100 AS quota
    FROM scores
)
SELECT doc_id, n_features, weight, score, if(eligible AND place <= quota, place, NULL) AS rank
FROM places
