-- uses: record_values
SELECT * EXCLUDE (origin, record) FROM record_values WHERE origin = 'docs'
