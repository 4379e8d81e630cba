-- uses: tab_headers
SELECT book_id, tab_index, tab_name, header_row, score FROM tab_headers
