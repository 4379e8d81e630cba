-- uses: price_series
SELECT resource_name, commodity_type, price_date, arg_max(marginal_price, time_interval) AS marginal_price,
    max(time_interval) AS priced_at, (price_date - max(time_interval)::DATE)::INT AS age_days
FROM (SELECT *, time_interval::DATE + unnest(range(8))::INT AS price_date FROM price_series)
WHERE price_date <= (SELECT max(time_interval)::DATE FROM price_series)
GROUP BY resource_name, commodity_type, price_date
