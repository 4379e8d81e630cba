-- Every time and price that the sheets spell, under the names that the parsers read.
-- uses: load_stored_table
SELECT unnest([time_interval, ingested_at_utc]) AS time_interval, marginal_price FROM load_stored_table
