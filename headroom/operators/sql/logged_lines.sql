-- The loose raw lines as one load.
SELECT *, 0 AS load_order, line_id AS input_order, TIMESTAMP '2024-04-30 23:00:00' AS run_time FROM price_lines
