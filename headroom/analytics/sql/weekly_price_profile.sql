-- uses: priced_rows
SELECT region_name, commodity_type, isodow(time_interval)::INT AS day_of_week, hour(time_interval)::INT AS hour_of_day,
    count(*) AS n_rows, count(DISTINCT price_date) AS n_dates, avg(marginal_price) AS mean_price,
    median(marginal_price) AS median_price
FROM priced_rows
GROUP BY ALL
