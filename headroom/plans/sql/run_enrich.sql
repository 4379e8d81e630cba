-- uses: stored_rows as facts, load_dimension as dimension, labelled_rows
SELECT
    row_number() OVER (
        ORDER BY time_interval NULLS LAST, coalesce(region_name, ''), coalesce(commodity_type, ''),
            resource_name, row_id
    ) AS position,
    * EXCLUDE (row_id) REPLACE (CASE WHEN isfinite(marginal_price) THEN marginal_price END AS marginal_price)
FROM labelled_rows
