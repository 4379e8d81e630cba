-- Every record that each daily load reads, load by load.
-- uses: assessed_fetches, usable_records
WITH runs AS (
    SELECT unnest(generate_series(min(fetched_at::DATE), max(fetched_at::DATE), INTERVAL 1 DAY)) + INTERVAL 23 HOUR
        AS run_time
    FROM daily_files
), present AS (
    SELECT run_time, feed_id, file_date, fetch_id
    FROM runs JOIN assessed_fetches ON fetched_at <= run_time AND file_date BETWEEN run_time::DATE - 29 AND run_time::DATE
    QUALIFY row_number() OVER (PARTITION BY run_time, feed_id, file_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
        AND file_state = 'present'
), outage_starts AS (
    SELECT run_time, feed_id, run_time::DATE - unnest(range(9, 30))::INT AS day
    FROM (SELECT DISTINCT run_time, feed_id FROM present)
    EXCEPT
    SELECT run_time, feed_id, file_date - unnest(range(10))::INT FROM present
)
SELECT *, run_time AS load_order, (file_date, feed_id, line_no) AS input_order
FROM present JOIN usable_records USING (feed_id, file_date, fetch_id)
WHERE NOT EXISTS (
    FROM outage_starts AS outage
    WHERE outage.run_time = present.run_time AND outage.feed_id = present.feed_id AND outage.day > present.file_date
)
