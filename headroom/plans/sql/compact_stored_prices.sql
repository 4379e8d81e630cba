-- uses: comparable_prices
SELECT * FROM comparable_prices
QUALIFY row_id = min(row_id) OVER (PARTITION BY time_interval, resource_name, commodity_type)
