-- uses: read_daily_csv as loaded_records, file_load as raw_lines, clean_rows
SELECT * FROM clean_rows
