SELECT feed_id, count(*) AS n_fetches, count(*) FILTER (is_good IS NOT TRUE) AS n_failed,
    max(file_date) FILTER (is_good) AS newest_file, max(fetched_at) FILTER (is_good) AS last_good_at,
    coalesce(newest_file <= (SELECT max(file_date) FROM daily_files) - 10, true) AS is_silent
FROM (
    SELECT DISTINCT fetch_id, feed_id, file_date, fetched_at, http_status = 200 AND strlen(body) > 300 AS is_good
    FROM daily_files
)
GROUP BY feed_id
