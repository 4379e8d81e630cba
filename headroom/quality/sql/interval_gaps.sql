-- uses: price_series
SELECT resource_name, commodity_type, lag(time_interval) OVER series AS gap_after, time_interval AS resumed_at,
    floor(epoch(resumed_at - gap_after) / 300)::INT - 1 AS n_missing,
    lag(marginal_price) OVER series AS price_before, marginal_price AS price_after
FROM price_series
WINDOW series AS (PARTITION BY resource_name, commodity_type ORDER BY time_interval)
QUALIFY epoch(resumed_at - gap_after) BETWEEN 600 AND 3600
