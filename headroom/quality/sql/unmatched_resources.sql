-- uses: filter_any_blank, keyed_prices
SELECT labelled.resource_name, row_number() OVER (ORDER BY labelled.resource_name) AS position,
    position <= 50 AS in_preview, bool_or(resource_key IN (SELECT resource_key FROM dimension)) AS is_listed,
    count(*) AS n_rows
FROM filter_any_blank AS labelled JOIN keyed_prices USING (row_id)
GROUP BY labelled.resource_name
