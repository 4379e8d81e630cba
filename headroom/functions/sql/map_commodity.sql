SELECT line_id, commodity_type, CASE commodity_type
    WHEN 'Dr' THEN 'Dispatchable' WHEN 'Rd' THEN 'Regulating Down'
    WHEN 'Ru' THEN 'Regulating Up' WHEN 'Fr' THEN 'Contingency' ELSE commodity_type
END AS mapped
FROM price_lines
