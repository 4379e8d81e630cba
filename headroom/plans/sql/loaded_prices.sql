-- The price table after the daily load.
-- uses: run_ingest
SELECT * FROM stored_prices UNION ALL BY NAME SELECT * FROM run_ingest
