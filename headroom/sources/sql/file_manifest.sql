-- uses: day_range, discover_base_paths
SELECT feed_id, file_date, n_requests,
    coalesce(base_path, '/var/www/html/wp-content/uploads/downloads/data/MPRESERVE/')
        || strftime(file_date, 'MP_RESERVE_%Y%m%d.csv') AS file_path,
    to_base64(encode(file_path)) AS token,
    coalesce(url, 'https://market.example/reserve/') || '?md_file=' || token AS download_url
FROM (SELECT feed_id, file_date, count(*) AS n_requests FROM day_range GROUP BY ALL)
LEFT JOIN (
    SELECT * FROM listing_pages JOIN discover_base_paths USING (page_id, feed_id)
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY crawled_at DESC, page_id DESC) = 1
) USING (feed_id)
