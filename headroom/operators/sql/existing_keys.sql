-- uses: comparable_prices
SELECT time_interval, resource_name, commodity_type, count(*) AS n_rows FROM comparable_prices GROUP BY ALL
