-- uses: sheet_texts as raw_lines, parsed_times, parsed_prices, existing_keys
SELECT * EXCLUDE (place) FROM (
    SELECT priced.parsed AS time_interval, nullif(region_name, '') AS region_name,
        trim(commodity_type, (FROM white_space)) AS commodity_type, nullif(resource_type, '') AS resource_type,
        resource_name, price.parsed AS marginal_price, contains(upper(resource_name), '_BAT') AS is_battery,
        nullif(source, '') AS source, nullif(source_url, '') AS source_url, loaded.parsed AS ingested_at_utc,
        (sheet_id, row_no) AS place
    FROM load_stored_table AS sheet
    LEFT JOIN parsed_times AS priced ON priced.written = sheet.time_interval
    LEFT JOIN parsed_times AS loaded ON loaded.written = sheet.ingested_at_utc
    LEFT JOIN parsed_prices AS price ON price.written = sheet.marginal_price
)
ANTI JOIN existing_keys USING (time_interval, resource_name, commodity_type)
WHERE time_interval IS NOT NULL AND resource_name <> '' AND commodity_type <> ''
QUALIFY row_number() OVER (PARTITION BY time_interval, resource_name, commodity_type ORDER BY place) = 1
