SELECT field_name, raw_value, count(DISTINCT line_id) AS n_lines, count(DISTINCT feed_id) AS n_feeds,
    min(file_date) AS first_date, max(file_date) AS last_date
FROM (
    SELECT *, 'region_name' AS field_name, region_name AS raw_value
    FROM price_lines WHERE region_name NOT IN ('CLUZ', 'CVIS', 'CMIN')
    UNION ALL
    SELECT *, 'commodity_type', commodity_type FROM price_lines WHERE commodity_type NOT IN ('Dr', 'Rd', 'Ru', 'Fr')
)
GROUP BY ALL
