-- uses: priced_rows
SELECT region_name, commodity_type, min(time_interval) AS started_at, max(time_interval) AS ended_at,
    count(*) AS n_rows, max(marginal_price) AS peak_price
FROM (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY region_name, commodity_type ORDER BY time_interval) AS alert
    FROM (
        SELECT *, time_interval > lag(time_interval) OVER market + INTERVAL 15 MINUTE AS is_break
        FROM priced_rows
        WHERE marginal_price >= 5000
        WINDOW market AS (PARTITION BY region_name, commodity_type ORDER BY time_interval)
    )
)
GROUP BY region_name, commodity_type, alert
