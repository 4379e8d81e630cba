SELECT sheet_id, row_number() OVER (PARTITION BY sheet_id ORDER BY row_no) - 1 AS record_no,
    [coalesce(cell, '') FOR cell IN cells[:n_cells]] AS cells, n_cells
FROM (
    SELECT *, coalesce(list_max([place FOR cell, place IN cells IF cell <> '']), 0)::INT AS n_cells FROM data_sheets
)
