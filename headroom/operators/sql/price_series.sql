-- uses: white_space, priced_rows
SELECT * FROM (
    SELECT trim(resource_name, (FROM white_space)) AS resource_name,
        trim(commodity_type, (FROM white_space)) AS commodity_type, time_interval, marginal_price, row_id
    FROM priced_rows
)
WHERE resource_name <> '' AND commodity_type <> ''
QUALIFY row_id = min(row_id) OVER (PARTITION BY resource_name, commodity_type, time_interval)
