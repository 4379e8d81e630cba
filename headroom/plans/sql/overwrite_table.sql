-- uses: enrich_prices
SELECT * EXCLUDE (row_id), row_id FROM enrich_prices
