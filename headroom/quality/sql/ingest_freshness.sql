WITH loaded AS (
    SELECT *, epoch(ingested_at_utc + INTERVAL 8 HOUR - time_interval) / 3600 AS lag_hours
    FROM stored_prices
    WHERE time_interval IS NOT NULL AND ingested_at_utc IS NOT NULL
), marks AS (
    SELECT ingested_at_utc,
        max(max(time_interval)) OVER (ORDER BY ingested_at_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM loaded
    GROUP BY ingested_at_utc
)
SELECT ingested_at_utc, ingested_at_utc + INTERVAL 8 HOUR AS ingested_at_market, count(*) AS n_rows,
    max(time_interval) AS newest_interval, avg(lag_hours) AS mean_lag_hours, max(lag_hours) AS max_lag_hours,
    mark AS previous_mark, count(*) FILTER (time_interval < mark) AS n_late
FROM loaded JOIN marks USING (ingested_at_utc)
GROUP BY ALL
