SELECT * EXCLUDE (row_id) FROM stored_prices
