-- loaded_records as one load.
SELECT *, 0 AS load_order, (file_date, feed_id, line_no) AS input_order, TIMESTAMP '2024-04-30 23:00:00' AS run_time
FROM loaded_records
