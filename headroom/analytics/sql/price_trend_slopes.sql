-- uses: price_series
SELECT resource_name, commodity_type, min(day) AS first_date, max(day) AS last_date, count(*) AS n_days,
    regr_intercept(y, x) AS start_level, regr_intercept(y, x) + regr_slope(y, x) * max(x) AS end_level,
    regr_slope(y, x) AS slope
FROM (
    SELECT resource_name, commodity_type, time_interval::DATE AS day, avg(marginal_price) AS y,
        day - min(day) OVER (PARTITION BY resource_name, commodity_type) AS x
    FROM price_series
    GROUP BY 1, 2, 3
)
GROUP BY ALL
HAVING count(*) >= 5
