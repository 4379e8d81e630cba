-- uses: standardize_prices
SELECT *, row_number() OVER (ORDER BY time_interval NULLS LAST, region_name NULLS LAST, line_id) AS position
FROM standardize_prices
