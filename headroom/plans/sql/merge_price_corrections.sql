-- uses: logged_lines as raw_lines, valid_lines, comparable_prices
SELECT row_id, time_interval, resource_name, commodity_type,
    CASE WHEN NOT isnan(kept.marginal_price) THEN kept.marginal_price END AS old_price,
    line.marginal_price AS new_price, line_id
FROM comparable_prices AS kept
JOIN (
    SELECT * FROM valid_lines WHERE isfinite(marginal_price)
    QUALIFY row_number() OVER (
        PARTITION BY time_interval, resource_name, commodity_type ORDER BY fetched_at DESC, line_id DESC
    ) = 1
) AS line USING (time_interval, resource_name, commodity_type)
WHERE old_price IS DISTINCT FROM new_price
