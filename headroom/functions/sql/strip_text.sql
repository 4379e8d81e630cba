-- uses: white_space
SELECT row_id, resource_name, trim(resource_name, (FROM white_space)) AS stripped FROM stored_prices
