-- uses: workbook_names
SELECT book_id, tab_index, row_no, score FROM workbook_names
