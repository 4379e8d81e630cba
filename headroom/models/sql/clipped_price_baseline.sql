-- uses: priced_rows
WITH RECURSIVE clipping AS (
    SELECT region_name, commodity_type, hour(time_interval)::INT AS hour_of_day, count(*) AS n_rows,
        list(marginal_price) AS prices, 0 AS passes
    FROM priced_rows
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT region_name, commodity_type, hour_of_day, n_rows,
        [price FOR price IN prices IF is_flat OR abs(price - mean) <= 3 * deviation], passes + 1
    FROM (
        SELECT *, list_avg(prices) AS mean, list_stddev_samp(prices) AS deviation,
            list_min(prices) = list_max(prices) AS is_flat
        FROM clipping
        WHERE passes < 20
    )
)
SELECT region_name, commodity_type, hour_of_day, n_rows, len(prices) AS n_kept, list_avg(prices) AS baseline,
    list_min(prices) AS low_price, list_max(prices) AS high_price
FROM clipping
WHERE passes = 20
