-- uses: logged_lines as raw_lines, valid_lines, winning_lines
SELECT contested.*, marginal_price AS kept_price, region_name AS kept_region
FROM (
    SELECT time_interval, resource_name, commodity_type, count(DISTINCT line_id) AS n_lines,
        count(DISTINCT marginal_price) AS n_prices, count(DISTINCT [region_name]) AS n_regions,
        min(marginal_price) AS min_price, max(marginal_price) AS max_price
    FROM valid_lines
    GROUP BY ALL
) AS contested
JOIN winning_lines USING (time_interval, resource_name, commodity_type)
WHERE n_prices > 1 OR n_regions > 1
