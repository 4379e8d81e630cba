SELECT row_id, coalesce(strftime(time_interval, '%Y-%m-%d %H:%M:%S'), '') AS time_interval,
    coalesce(region_name, '') AS region_name, coalesce(commodity_type, '') AS commodity_type,
    coalesce(resource_type, '') AS resource_type, coalesce(resource_name, '') AS resource_name,
    CASE WHEN isfinite(marginal_price) THEN marginal_price END AS marginal_price, is_battery,
    coalesce(source, '') AS source, coalesce(source_url, '') AS source_url,
    coalesce(strftime(ingested_at_utc, '%Y-%m-%d %H:%M:%S'), '') AS ingested_at_utc
FROM stored_prices
