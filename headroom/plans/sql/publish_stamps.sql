-- uses: infer_layout, republish_sheets
SELECT sheet_id, unnest(range(5)) AS turn,
    unnest([
        'data_prep_last_updated_utc', 'data_prep_last_updated_pht', 'data_prep_rows',
        'data_prep_unmatched_resources', 'reference_gsheet_id'
    ]) AS label,
    unnest(['2024-04-30 23:00:00', '2024-05-01 07:00:00', n::VARCHAR, n_unmatched::VARCHAR, 'lookup_sheets'])
        AS label_value
FROM (
    SELECT sheet_id, count(position) AS n,
        count(DISTINCT resource_name) FILTER ('' IN (plant_name, unit_generator, location, fuel, operator_owner))
            AS n_unmatched
    FROM infer_layout LEFT JOIN republish_sheets USING (sheet_id)
    WHERE layout <> 'unknown'
    GROUP BY sheet_id
)
