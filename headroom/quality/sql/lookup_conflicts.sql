-- uses: listed_entries, dedup_dimension
WITH cells AS (
    FROM listed_entries
    UNPIVOT (value FOR attribute_name IN (plant_name, unit_generator, location, fuel, operator_owner))
)
SELECT later.entry_id, attribute_name, resource_key, kept.entry_id AS kept_entry_id, kept.value AS kept_value,
    later.value AS ignored_value, kept.value = '' AS fills_blank
FROM cells AS later
JOIN (FROM cells SEMI JOIN dedup_dimension USING (entry_id)) AS kept USING (resource_key, attribute_name)
WHERE later.value NOT IN ('', kept.value)
