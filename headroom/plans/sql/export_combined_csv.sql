-- A file is reached unless ten missing days in a row lie between it and today.
-- uses: present_files, read_daily_csv
WITH outage_starts AS (
    SELECT feed_id, DATE '2024-04-30' - unnest(range(9, 30))::INT AS day
    FROM (SELECT DISTINCT feed_id FROM present_files)
    EXCEPT
    SELECT feed_id, file_date - unnest(range(10))::INT FROM present_files
)
SELECT * FROM read_daily_csv AS record
WHERE file_date BETWEEN '2024-04-01' AND '2024-04-30'
    AND NOT EXISTS (
        FROM outage_starts AS outage WHERE outage.feed_id = record.feed_id AND outage.day > record.file_date
    )
