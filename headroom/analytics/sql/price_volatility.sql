-- uses: price_series
SELECT resource_name, commodity_type, month_start, count(*) AS n_steps, count(*) FILTER (change = 0) AS n_flat,
    avg(abs(change)) AS mean_abs_change, max(change) AS max_change, min(change) AS min_change
FROM (
    SELECT resource_name, commodity_type, date_trunc('month', time_interval)::DATE AS month_start,
        later.marginal_price - earlier.marginal_price AS change
    FROM price_series AS later
    JOIN (SELECT * REPLACE (time_interval + INTERVAL 5 MINUTE AS time_interval) FROM price_series) AS earlier
        USING (resource_name, commodity_type, time_interval)
)
GROUP BY ALL
