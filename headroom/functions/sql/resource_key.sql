-- uses: keyed_prices
SELECT row_id, resource_name, resource_key FROM keyed_prices
