-- uses: logged_lines as raw_lines, unseen_rows
SELECT * FROM unseen_rows
