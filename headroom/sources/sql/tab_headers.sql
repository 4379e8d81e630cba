-- uses: workbook_names
SELECT * RENAME (row_no AS header_row)
FROM workbook_names
WHERE row_no < 10
QUALIFY row_number() OVER (PARTITION BY book_id, tab_index ORDER BY score DESC, row_no) = 1
