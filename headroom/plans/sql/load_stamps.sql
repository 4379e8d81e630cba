SELECT sheet_id, unnest([1, 2]) AS turn, unnest(['last_updated_utc', 'last_updated_pht']) AS label,
    unnest(['2024-04-30 23:00:00', '2024-05-01 07:00:00']) AS label_value
FROM (SELECT sheet_id FROM metadata_rows UNION SELECT sheet_id FROM data_sheets)
