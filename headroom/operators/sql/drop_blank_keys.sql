SELECT * FROM stored_prices WHERE time_interval IS NOT NULL AND resource_name <> '' AND commodity_type <> ''
