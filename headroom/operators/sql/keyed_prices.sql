-- uses: white_space
SELECT *, translate(upper(coalesce(resource_name, '')), (FROM white_space), '') AS resource_key FROM stored_prices
