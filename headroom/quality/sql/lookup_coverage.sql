-- uses: keyed_prices, dedup_dimension
SELECT time_interval::DATE AS price_date, coalesce(region_name, '') AS region_name, count(*) AS n_rows,
    count(*) FILTER ('' NOT IN (plant_name, unit_generator, location, fuel, operator_owner)) AS n_complete,
    count(entry_id) - n_complete AS n_partial, count(*) - count(entry_id) AS n_unlisted,
    n_complete / n_rows AS complete_share,
    count(DISTINCT resource_key) FILTER (entry_id IS NULL AND resource_key <> '') AS n_unlisted_keys
FROM keyed_prices LEFT JOIN dedup_dimension USING (resource_key)
WHERE time_interval IS NOT NULL
GROUP BY 1, 2
