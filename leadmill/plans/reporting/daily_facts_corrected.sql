-- uses: facts_backfill
SELECT * FROM facts_backfill WHERE fact_date = DATE '2024-01-15'
