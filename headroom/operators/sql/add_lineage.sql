-- uses: standardize_prices
SELECT *, 'RSVMKT' AS source, 'https://market.example/reserve/' AS source_url,
    TIMESTAMP '2024-04-30 23:00:00' AS ingested_at_utc
FROM standardize_prices
