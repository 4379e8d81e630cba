-- uses: priced_rows
SELECT date_trunc('week', price_date)::DATE AS week_start, region_name, commodity_type,
    count(*) FILTER (battery) AS n_battery, count(*) FILTER (NOT battery) AS n_other,
    n_battery / count(*) AS battery_share, avg(marginal_price) FILTER (battery) AS battery_price,
    avg(marginal_price) FILTER (NOT battery) AS other_price
FROM (SELECT *, contains(upper(coalesce(resource_name, '')), '_BAT') AS battery FROM priced_rows)
GROUP BY 1, 2, 3
