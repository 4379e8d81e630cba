-- uses: price_series
SELECT resource_name, commodity_type, time_interval, marginal_price,
    count(*) FILTER (marginal_price > 0) OVER history AS n_history,
    avg(marginal_price) FILTER (marginal_price > 0) OVER history AS baseline, marginal_price / baseline AS ratio
FROM price_series
WINDOW history AS (
    PARTITION BY resource_name, commodity_type ORDER BY time_interval
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY n_history >= 6 AND marginal_price > 3 * baseline
