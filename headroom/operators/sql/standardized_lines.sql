-- raw_lines with standardized values.
-- uses: white_space, parsed_times, parsed_prices, titled_texts
SELECT line.* REPLACE (
    times.parsed AS time_interval,
    CASE region_name
        WHEN 'CLUZ' THEN 'Luzon' WHEN 'CVIS' THEN 'Visayas' WHEN 'CMIN' THEN 'Mindanao' ELSE region_name
    END AS region_name,
    CASE commodity_type
        WHEN 'Dr' THEN 'Dispatchable' WHEN 'Rd' THEN 'Regulating Down'
        WHEN 'Ru' THEN 'Regulating Up' WHEN 'Fr' THEN 'Contingency'
        ELSE nullif(trim(commodities.titled, (FROM white_space)), '')
    END AS commodity_type,
    kinds.titled AS resource_type,
    nullif(trim(resource_name, (FROM white_space)), '') AS resource_name,
    prices.parsed AS marginal_price
), coalesce(contains(upper(line.resource_name), '_BAT'), false) AS is_battery
FROM raw_lines AS line
LEFT JOIN parsed_times AS times ON times.written = line.time_interval
LEFT JOIN parsed_prices AS prices ON prices.written = line.marginal_price
LEFT JOIN titled_texts AS commodities ON commodities.written = line.commodity_type
LEFT JOIN titled_texts AS kinds ON kinds.written = line.resource_type
