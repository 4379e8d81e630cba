-- uses: mark_available
SELECT feed_id, file_date, fetch_id FROM mark_available WHERE file_state = 'present'
