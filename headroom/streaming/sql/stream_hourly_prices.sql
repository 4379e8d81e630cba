-- uses: logged_lines as raw_lines, valid_lines
SELECT date_trunc('hour', time_interval) AS hour_start, coalesce(region_name, '') AS region_name, commodity_type,
    count(*) AS n_prices, avg(marginal_price) AS mean_price, min(marginal_price) AS min_price,
    max(marginal_price) AS max_price
FROM (
    SELECT * FROM valid_lines WHERE isfinite(marginal_price)
    QUALIFY row_number() OVER (
        PARTITION BY time_interval, resource_name, commodity_type ORDER BY fetched_at, line_id
    ) = 1
)
GROUP BY ALL
