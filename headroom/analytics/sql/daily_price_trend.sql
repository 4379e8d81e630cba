-- uses: priced_rows
SELECT DISTINCT region_name, commodity_type, price_date, count(*) OVER today AS n_rows,
    avg(marginal_price) OVER today AS mean_price, min(marginal_price) OVER today AS min_price,
    max(marginal_price) OVER today AS max_price,
    avg(marginal_price) OVER (market RANGE INTERVAL 6 DAY PRECEDING) AS mean_7d,
    avg(marginal_price) OVER (market RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
        AS previous_mean
FROM priced_rows
WINDOW today AS (PARTITION BY region_name, commodity_type, price_date),
    market AS (PARTITION BY region_name, commodity_type ORDER BY price_date)
