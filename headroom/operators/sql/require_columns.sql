SELECT * FROM stored_prices
