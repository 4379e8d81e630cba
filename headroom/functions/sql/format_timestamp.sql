SELECT row_id, time_interval, strftime(time_interval, '%Y-%m-%d %H:%M:%S') AS formatted FROM stored_prices
