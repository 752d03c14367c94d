-- uses: base_records
SELECT * EXCLUDE (origin, record) FROM base_records WHERE origin = 'docs'
