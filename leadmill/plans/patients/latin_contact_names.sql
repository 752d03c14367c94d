-- uses: current_parties, latin_spellings
SELECT source, id, latin_name, if(place = 1, latin_name, latin_name || '__' || place) AS handle
FROM (
    SELECT source, id, nullif(spelled, '') AS latin_name,
        row_number() OVER (PARTITION BY lower(spelled) ORDER BY source, id) AS place
    FROM current_parties LEFT JOIN latin_spellings ON text = name
    WHERE entity = 'contact'
)
