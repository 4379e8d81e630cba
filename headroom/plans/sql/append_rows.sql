-- uses: new_rows_only
SELECT * EXCLUDE (row_id) FROM stored_prices UNION ALL SELECT * FROM new_rows_only
