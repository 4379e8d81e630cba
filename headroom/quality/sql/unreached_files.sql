-- uses: assessed_fetches, present_files, daily_loads
SELECT feed_id, file_date, fetch_id, fetched_at, n_rows, CASE
    WHEN fetched_at > file_date + 29 + INTERVAL 23 HOUR THEN 'too_late'
    WHEN greatest(fetched_at, file_date) > (SELECT max(fetched_at::DATE) + INTERVAL 23 HOUR FROM daily_files)
        THEN 'not_due'
    ELSE 'behind_outage'
END AS reason
FROM assessed_fetches SEMI JOIN present_files USING (fetch_id) ANTI JOIN daily_loads USING (fetch_id)
