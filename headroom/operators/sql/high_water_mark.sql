-- uses: comparable_prices
SELECT max(time_interval) AS latest_interval FROM comparable_prices
