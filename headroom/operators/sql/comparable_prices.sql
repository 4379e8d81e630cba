-- The stored rows with a complete key, in comparable form.
-- uses: white_space
SELECT * FROM (
    SELECT * REPLACE (
        date_trunc('second', time_interval) AS time_interval,
        trim(resource_name, (FROM white_space)) AS resource_name,
        trim(commodity_type, (FROM white_space)) AS commodity_type
    )
    FROM stored_prices
)
WHERE time_interval IS NOT NULL AND resource_name <> '' AND commodity_type <> ''
