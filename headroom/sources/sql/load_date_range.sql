-- uses: stop_after_gap, read_daily_csv
SELECT request_id, read_daily_csv.* FROM stop_after_gap JOIN read_daily_csv USING (feed_id, file_date)
