-- Each sheet's first row and what follows from it.
-- uses: white_space
SELECT *, CASE
    WHEN list_has_all(plain, ['time_interval', 'region_name', 'commodity_type', 'resource_name', 'marginal_price'])
        THEN 'headed'
    WHEN n_cells = 13 AND lower(trim(cells[11], (FROM white_space))) = 'rsvmkt'
        AND lower(trim(cells[12], (FROM white_space))) LIKE 'http%' THEN 'published_old'
    WHEN n_cells = 13 THEN 'published'
    WHEN n_cells = 10 THEN 'clean'
    ELSE 'unknown'
END AS layout
FROM (
    SELECT *, len(cells)::INT AS n_cells, count(*) OVER sheet AS n_rows,
        [trim(regexp_replace(lower(coalesce(cell, '')), '[^a-z0-9]+', '_', 'g'), '_') FOR cell IN cells] AS plain
    FROM data_sheets
    WINDOW sheet AS (PARTITION BY sheet_id)
    QUALIFY row_no = min(row_no) OVER sheet
)
