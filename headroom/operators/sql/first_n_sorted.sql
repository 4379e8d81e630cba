-- uses: filter_any_blank
SELECT DISTINCT resource_name FROM filter_any_blank ORDER BY resource_name LIMIT 50
