SELECT line_id, resource_name, coalesce(contains(upper(resource_name), '_BAT'), false) AS is_battery
FROM price_lines
