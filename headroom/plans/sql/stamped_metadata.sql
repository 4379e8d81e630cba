-- metadata_rows after upserting stamps, which has sheet_id, turn, label and label_value.
-- uses: white_space
WITH placed AS (
    SELECT *, (
        SELECT min(row_no) FROM metadata_rows AS tab
        WHERE tab.sheet_id = stamps.sheet_id AND trim(tab.label, (FROM white_space)) = stamps.label
    ) AS row_no, (
        SELECT coalesce(max(row_no), -1) FROM metadata_rows AS tab WHERE tab.sheet_id = stamps.sheet_id
    ) AS last_row
    FROM stamps
)
SELECT sheet_id, row_no, tab.label, coalesce(placed.label_value, tab.label_value) AS label_value
FROM metadata_rows AS tab LEFT JOIN placed USING (sheet_id, row_no)
UNION ALL
SELECT sheet_id, last_row + row_number() OVER (PARTITION BY sheet_id ORDER BY turn), label, label_value
FROM placed
WHERE row_no IS NULL
