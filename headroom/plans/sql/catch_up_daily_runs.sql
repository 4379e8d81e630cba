-- uses: daily_loads as raw_lines, clean_rows
SELECT * FROM clean_rows
