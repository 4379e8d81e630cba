SELECT * EXCLUDE (resource_type, is_battery) FROM stored_prices
