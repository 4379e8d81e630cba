SELECT line_id, region_name, CASE region_name
    WHEN 'CLUZ' THEN 'Luzon' WHEN 'CVIS' THEN 'Visayas' WHEN 'CMIN' THEN 'Mindanao' ELSE region_name
END AS mapped
FROM price_lines
