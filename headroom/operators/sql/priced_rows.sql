-- uses: keyed_prices
SELECT * REPLACE (coalesce(region_name, '') AS region_name, coalesce(commodity_type, '') AS commodity_type),
    time_interval::DATE AS price_date, date_trunc('month', time_interval)::DATE AS month_start
FROM keyed_prices
WHERE time_interval IS NOT NULL AND isfinite(marginal_price)
