-- uses: sheet_heads
SELECT sheet_id, layout, n_cells, n_rows FROM sheet_heads
