SELECT time_interval, resource_name, marginal_price, commodity_type, region_name, ingested_at_utc, source, source_url,
    row_id, resource_type, is_battery
FROM stored_prices
