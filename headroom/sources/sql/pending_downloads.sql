-- uses: file_manifest, mark_available
SELECT feed_id, file_date, coalesce(file_state, 'unfetched') AS reason, n_requests, download_url
FROM file_manifest LEFT JOIN mark_available USING (feed_id, file_date)
WHERE file_state IS DISTINCT FROM 'present'
