SELECT row_id, ingested_at_utc, ingested_at_utc + INTERVAL 8 HOUR AS ingested_at_market FROM stored_prices
