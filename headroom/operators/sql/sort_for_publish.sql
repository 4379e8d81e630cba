SELECT *, row_number() OVER (
    ORDER BY time_interval NULLS LAST, coalesce(region_name, ''), coalesce(commodity_type, ''),
        coalesce(resource_name, ''), row_id
) AS position
FROM stored_prices
