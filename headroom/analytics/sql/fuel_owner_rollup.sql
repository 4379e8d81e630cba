-- uses: priced_rows, enrich_prices
SELECT month_start, (3 - bit_count(grouping(fuel, operator_owner, plant_name)))::INT AS depth,
    fuel, operator_owner, plant_name, count(*) AS n_rows, count(DISTINCT nullif(resource_key, '')) AS n_resources,
    avg(marginal_price) AS mean_price, max(marginal_price) AS max_price
FROM priced_rows JOIN enrich_prices USING (row_id, marginal_price)
GROUP BY month_start, ROLLUP (fuel, operator_owner, plant_name)
