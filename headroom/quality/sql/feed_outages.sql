-- uses: mark_available
SELECT feed_id, min(file_date) AS first_date, max(file_date) AS last_date, count(*)::INT AS n_days,
    count(*) FILTER (file_state IS NULL)::INT AS n_unfetched, count(*) >= 10 AS stops_scan
FROM (
    SELECT *, file_date - (row_number() OVER (PARTITION BY feed_id ORDER BY file_date))::INT AS island
    FROM (
        SELECT feed_id, unnest(days)::DATE AS file_date
        FROM (
            SELECT DISTINCT feed_id,
                (SELECT generate_series(min(file_date), max(file_date), INTERVAL 1 DAY) FROM daily_files) AS days
            FROM daily_files
        )
    )
    LEFT JOIN mark_available USING (feed_id, file_date)
    WHERE file_state IS DISTINCT FROM 'present'
)
GROUP BY feed_id, island
