SELECT request_id, feed_id, last - back::INT AS file_date, back::INT + 1 AS scan_no, start_date IS NOT NULL AS is_fixed
FROM (
    SELECT *, unnest(range(coalesce(last - start_date + 1, max_days, 30))) AS back
    FROM (SELECT *, coalesce(end_date, run_date) AS last FROM fetch_requests)
)
