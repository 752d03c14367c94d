-- uses: contact_values
WITH people AS (
    SELECT source, id, trim(regexp_replace(replace(lower(name), 'ё', 'е'), ' +', ' ', 'g'), ' ') AS spelled,
        first(value_json ORDER BY position) AS birthday
    FROM current_parties JOIN contact_values USING (source, id)
    WHERE entity = 'contact' AND field_code = 'BIRTHDAY' AND spelled <> ''
    GROUP BY ALL
    HAVING regexp_full_match(birthday, '-?[1-9]\d*')
), pairs AS (
    SELECT a.source AS source_a, a.id AS id_a, b.source AS source_b, b.id AS id_b,
        a.spelled AS name_a, b.spelled AS name_b,
        array_to_string(list_distinct(split(a.spelled || b.spelled, '')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS single_bytes
    FROM people a JOIN people b ON a.birthday = b.birthday AND (a.source, a.id) < (b.source, b.id)
)
-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per letter.
SELECT source_a, id_a, source_b, id_b, levenshtein(
    translate(name_a, letters, single_bytes), translate(name_b, letters, single_bytes))::INT AS distance
FROM pairs WHERE distance <= 2
