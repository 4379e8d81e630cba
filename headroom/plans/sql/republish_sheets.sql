-- uses: load_stored_table as raw_lines, parsed_times, load_dimension
SELECT sheet_id,
    row_number() OVER (
        PARTITION BY sheet_id ORDER BY parsed NULLS LAST, region_name, commodity_type, sheet.resource_name, sheet.row_no
    ) AS position,
    time_interval, sheet.resource_name, coalesce(listed.plant_name, '') AS plant_name, marginal_price,
    coalesce(listed.unit_generator, '') AS unit_generator, coalesce(listed.fuel, '') AS fuel, commodity_type,
    coalesce(listed.operator_owner, '') AS operator_owner, region_name, coalesce(listed.location, '') AS location,
    ingested_at_utc, source, source_url
FROM raw_lines AS sheet
JOIN parsed_times ON written = time_interval
LEFT JOIN load_dimension AS listed USING (resource_key)
