-- uses: price_series
SELECT resource_name, commodity_type, date_trunc('hour', time_interval) AS hour_start,
    arg_min(marginal_price, time_interval) AS open_price, max(marginal_price) AS high_price,
    min(marginal_price) AS low_price, arg_max(marginal_price, time_interval) AS close_price,
    avg(marginal_price) AS mean_price, count(*) AS n_intervals
FROM price_series
GROUP BY ALL
