-- uses: priced_rows
SELECT commodity_type, hour_start, max(price) FILTER (region_name = 'Luzon') AS luzon_price,
    max(price) FILTER (region_name = 'Visayas') AS visayas_price,
    max(price) FILTER (region_name = 'Mindanao') AS mindanao_price, count(*)::INT AS n_regions,
    CASE WHEN count(*) > 1 THEN max(price) - min(price) END AS spread
FROM (
    SELECT commodity_type, date_trunc('hour', time_interval) AS hour_start, region_name, avg(marginal_price) AS price
    FROM priced_rows
    WHERE region_name IN ('Luzon', 'Visayas', 'Mindanao')
    GROUP BY ALL
)
GROUP BY ALL
