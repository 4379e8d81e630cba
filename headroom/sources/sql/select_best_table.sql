-- uses: white_space, detect_header_row
SELECT *, CASE
    WHEN score < 4 THEN 'no_table' WHEN n_rows = 0 THEN 'empty' WHEN score < 6 THEN 'missing_columns' ELSE 'ok'
END AS verdict
FROM (
    SELECT *, (
        SELECT count(*) FROM lookup_sheets AS body
        WHERE body.book_id = tab.book_id AND body.tab_index = tab.tab_index AND body.row_no > tab.header_row
            AND trim(array_to_string(cells, ''), (FROM white_space)) <> ''
    ) AS n_rows
    FROM detect_header_row AS tab
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY score DESC, tab_index) = 1
)
