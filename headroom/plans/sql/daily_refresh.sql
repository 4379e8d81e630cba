-- uses: loaded_prices as facts, load_dimension as dimension, labelled_rows
SELECT * EXCLUDE (row_id) REPLACE (CASE WHEN isfinite(marginal_price) THEN marginal_price END AS marginal_price)
FROM labelled_rows
