-- uses: keyed_prices, dedup_dimension
SELECT resource_key, row_id, priced.resource_name, listed.resource_name AS resource_name_1
FROM keyed_prices AS priced LEFT JOIN dedup_dimension AS listed USING (resource_key)
