-- uses: arriving_records as raw_lines, unseen_rows
SELECT * FROM unseen_rows
