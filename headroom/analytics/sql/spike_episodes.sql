-- uses: price_series
SELECT resource_name, commodity_type, min(time_interval) AS started_at, max(time_interval) AS ended_at,
    count(*) AS n_intervals, avg(marginal_price) AS mean_price, max(marginal_price) AS peak_price,
    first(time_interval ORDER BY marginal_price DESC, time_interval) AS peak_at
FROM (
    SELECT *,
        count(*) FILTER (is_break) OVER (PARTITION BY resource_name, commodity_type ORDER BY time_interval) AS episode
    FROM (
        SELECT *,
            marginal_price < 5000 OR time_interval > lag(time_interval) OVER series + INTERVAL 5 MINUTE AS is_break
        FROM price_series
        WINDOW series AS (PARTITION BY resource_name, commodity_type ORDER BY time_interval)
    )
)
WHERE marginal_price >= 5000
GROUP BY resource_name, commodity_type, episode
