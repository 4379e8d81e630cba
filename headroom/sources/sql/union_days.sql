-- uses: read_daily_csv
SELECT * EXCLUDE (feed_id, file_date, line_no), feed_id, file_date, line_no FROM read_daily_csv
UNION ALL BY NAME
SELECT * FROM price_lines
