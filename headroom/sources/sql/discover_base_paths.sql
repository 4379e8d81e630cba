SELECT page_id, feed_id,
    coalesce(regexp_replace(path, '/[^/]*$', '') || '/', '/var/www/html/wp-content/uploads/downloads/data/MPRESERVE/')
        AS base_path,
    path IS NULL AS used_fallback
FROM (
    SELECT *, regexp_extract(html, 'md_file=([A-Za-z0-9+/=]+)', 1) AS token,
        CASE WHEN regexp_full_match(token, '([^=]{4})*([^=]{4}|[^=]{3}=|[^=]{2}==)')
            THEN try(decode(from_base64(token)))
        END AS path
    FROM listing_pages
)
