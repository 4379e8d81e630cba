-- uses: logged_lines as raw_lines, valid_lines
SELECT resource_name, commodity_type, time_interval, marginal_price, region_name, fetched_at, line_id
FROM valid_lines
WHERE isfinite(marginal_price)
QUALIFY row_number() OVER (
    PARTITION BY resource_name, commodity_type ORDER BY time_interval DESC, fetched_at DESC, line_id DESC
) = 1
