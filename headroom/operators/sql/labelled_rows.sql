-- The rows of facts with the labels of dimension.
-- uses: white_space
SELECT row_id, time_interval, fact.name AS resource_name, coalesce(plant_name, '') AS plant_name, marginal_price,
    coalesce(unit_generator, '') AS unit_generator, coalesce(fuel, '') AS fuel, commodity_type,
    coalesce(operator_owner, '') AS operator_owner, region_name, coalesce(location, '') AS location,
    ingested_at_utc, source, source_url
FROM (
    SELECT *, coalesce(trim(resource_name, (FROM white_space)), '') AS name,
        translate(upper(resource_name), (FROM white_space), '') AS resource_key
    FROM facts
) AS fact
LEFT JOIN dimension USING (resource_key)
