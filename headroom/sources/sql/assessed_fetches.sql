-- uses: fetched_records
SELECT feed_id, file_date, fetch_id, fetched_at, n_bytes, headings,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN n_bytes <= 300 THEN 'short'
        WHEN is_unclosed OR widest > len(headings) THEN 'malformed'
        WHEN coalesce(n_records, 0) = 0 THEN 'empty'
        ELSE 'present'
    END AS file_state,
    CASE WHEN file_state = 'present' THEN n_records END AS n_rows
FROM (SELECT DISTINCT * EXCLUDE (body), coalesce(strlen(body), 0) AS n_bytes FROM daily_files)
LEFT JOIN (
    SELECT fetch_id, arg_min(cells, line_no) AS headings, max(len(cells)) AS widest,
        bool_or(is_unclosed) AS is_unclosed, max(line_no) AS n_records
    FROM fetched_records
    GROUP BY fetch_id
) USING (fetch_id)
