-- uses: white_space
SELECT translate(upper(resource_name), (FROM white_space), '') AS resource_key, *
FROM (
    SELECT entry_id,
        coalesce(trim(resource_name, (FROM white_space)), '') AS resource_name,
        coalesce(trim(plant_name, (FROM white_space)), '') AS plant_name,
        coalesce(trim(unit_generator, (FROM white_space)), '') AS unit_generator,
        coalesce(trim(location, (FROM white_space)), '') AS location,
        coalesce(trim(fuel, (FROM white_space)), '') AS fuel,
        coalesce(trim(operator_owner, (FROM white_space)), '') AS operator_owner
    FROM resource_list
)
WHERE resource_name <> ''
