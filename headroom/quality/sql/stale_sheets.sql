-- uses: white_space
WITH stamps AS (
    SELECT sheet_id, name, CASE WHEN regexp_full_match(label_value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(label_value, '%Y-%m-%d %H:%M:%S')
    END AS stamp
    FROM (SELECT *, trim(label, (FROM white_space)) AS name FROM metadata_rows)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY sheet_id, name)
)
SELECT *, CASE
    WHEN loaded_at IS NULL THEN 'unknown'
    WHEN loaded_at < TIMESTAMP '2024-04-29 23:00:00' THEN 'load_overdue'
    WHEN published_at IS NULL OR published_at < loaded_at THEN 'publish_behind'
    ELSE 'ok'
END AS health
FROM (SELECT sheet_id FROM metadata_rows UNION SELECT sheet_id FROM data_sheets)
LEFT JOIN (SELECT sheet_id, stamp AS loaded_at FROM stamps WHERE name = 'last_updated_utc') USING (sheet_id)
LEFT JOIN (SELECT sheet_id, stamp AS published_at FROM stamps WHERE name = 'data_prep_last_updated_utc')
    USING (sheet_id)
