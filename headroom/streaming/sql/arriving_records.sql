-- Every usable fetch as a load of its own.
-- uses: usable_records
SELECT *, (fetched_at, fetch_id) AS load_order, line_no AS input_order, TIMESTAMP '2024-04-30 23:00:00' AS run_time
FROM usable_records
