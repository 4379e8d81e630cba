-- uses: keyed_prices, dedup_dimension
SELECT resource_key, row_id, plant_name, unit_generator, location, fuel, operator_owner
FROM keyed_prices LEFT JOIN dedup_dimension USING (resource_key)
