-- uses: enrich_prices
SELECT * REPLACE (CASE WHEN isfinite(marginal_price) THEN marginal_price END AS marginal_price) FROM enrich_prices
