-- uses: logged_lines as raw_lines, clean_rows
SELECT * FROM clean_rows
