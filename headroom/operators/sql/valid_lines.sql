-- uses: standardized_lines
SELECT * FROM standardized_lines
WHERE time_interval IS NOT NULL AND resource_name IS NOT NULL
    AND commodity_type IS NOT NULL AND marginal_price IS NOT NULL
