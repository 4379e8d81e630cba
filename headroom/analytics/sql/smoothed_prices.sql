-- uses: price_series
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY resource_name, commodity_type ORDER BY time_interval) AS step,
        dense_rank() OVER (ORDER BY resource_name, commodity_type) AS series
    FROM price_series
), levels AS (
    SELECT series, step, marginal_price AS smoothed_price FROM numbered WHERE step = 1
    UNION ALL
    SELECT numbered.series, numbered.step, 0.1 * marginal_price + 0.9 * smoothed_price
    FROM levels JOIN numbered ON numbered.series = levels.series AND numbered.step = levels.step + 1
)
SELECT resource_name, commodity_type, time_interval, marginal_price, smoothed_price
FROM numbered JOIN levels USING (series, step)
