SELECT sheet_id, row_no, list_resize(cells, 13, '') AS cells FROM data_sheets
