-- uses: day_range, present_files
WITH walk AS (
    SELECT *, scan_no - coalesce(max(scan_no) FILTER (fetch_id IS NOT NULL) OVER so_far, 0) AS missing_run
    FROM day_range
    LEFT JOIN present_files USING (feed_id, file_date)
    JOIN (SELECT request_id, coalesce(missing_limit, 10) AS missing_limit FROM fetch_requests) USING (request_id)
    WINDOW so_far AS (PARTITION BY request_id ORDER BY scan_no)
)
SELECT request_id, feed_id, file_date, fetch_id
FROM walk
QUALIFY fetch_id IS NOT NULL AND scan_no <= coalesce(
    min(scan_no) FILTER (NOT is_fixed AND missing_run >= missing_limit) OVER (PARTITION BY request_id), scan_no
)
