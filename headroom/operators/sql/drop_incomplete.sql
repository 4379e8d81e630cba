-- uses: logged_lines as raw_lines, valid_lines
SELECT line_id, time_interval, region_name, commodity_type, resource_type, resource_name, marginal_price, is_battery
FROM valid_lines
