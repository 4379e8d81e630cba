-- uses: white_space, load_stored_table, load_dimension
SELECT resource_key, attribute_name, old_value, new_value,
    CASE WHEN old_value = '' THEN 'added' WHEN new_value = '' THEN 'erased' ELSE 'changed' END AS change_kind,
    count(*) AS n_rows, count(DISTINCT sheet_id) AS n_sheets
FROM (
    SELECT sheet_id, resource_key, attribute_name, trim(shown, (FROM white_space)) AS old_value,
        coalesce(listed, '') AS new_value
    FROM (
        FROM load_stored_table
        UNPIVOT (shown FOR attribute_name IN (plant_name, unit_generator, location, fuel, operator_owner))
    )
    LEFT JOIN (
        FROM load_dimension
        UNPIVOT (listed FOR attribute_name IN (plant_name, unit_generator, location, fuel, operator_owner))
    ) USING (resource_key, attribute_name)
)
WHERE old_value <> new_value
GROUP BY ALL
