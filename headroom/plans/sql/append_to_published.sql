-- uses: enrich_prices, new_rows_only
SELECT * EXCLUDE (row_id) FROM enrich_prices
UNION ALL
SELECT time_interval, resource_name, '', marginal_price, '', '', commodity_type, '', region_name, '',
    ingested_at_utc, source, source_url
FROM new_rows_only
