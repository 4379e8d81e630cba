-- uses: enrich_prices
SELECT time_interval, region_name, commodity_type, '' AS resource_type, resource_name, marginal_price,
    NULL::BOOLEAN AS is_battery, source, source_url, ingested_at_utc
FROM enrich_prices
