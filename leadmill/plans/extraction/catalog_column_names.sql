-- uses: latin_spellings
WITH numbered AS (
    SELECT c.*, spelled, row_number() OVER (PARTITION BY source, spelled ORDER BY entry_no) AS nth
    FROM field_catalog c JOIN latin_spellings ON text = concat(entity, '_', name)
), ranked AS (
    SELECT spelled, nth, rank() OVER (PARTITION BY lower(spelled) ORDER BY min(entry_no)) AS place
    FROM numbered GROUP BY spelled, nth
)
SELECT source, entity, field_id, upper(coalesce(field_type, '')) AS field_type,
    CASE WHEN place = 1 THEN spelled ELSE spelled || '__' || place END AS column_name
FROM numbered JOIN ranked USING (spelled, nth)
