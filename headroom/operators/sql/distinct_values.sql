SELECT DISTINCT resource_name FROM stored_prices
