-- uses: enrich_prices
SELECT * FROM enrich_prices WHERE '' IN (plant_name, unit_generator, location, fuel, operator_owner)
