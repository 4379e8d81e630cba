-- uses: assessed_fetches
SELECT feed_id, file_date, fetch_id, n_bytes, file_state, n_rows
FROM assessed_fetches
QUALIFY row_number() OVER (PARTITION BY feed_id, file_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
