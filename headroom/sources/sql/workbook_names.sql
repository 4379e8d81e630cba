-- Every workbook row read as a header.
SELECT *, len(list_intersect(
    names, ['resource_name', 'plant_name', 'unit_generator', 'location', 'fuel', 'operator_owner']
))::INT AS score
FROM (
    SELECT *, [
        CASE
            WHEN name IN ('full_resource_name', 'resource', 'resources') THEN 'resource_name'
            WHEN name = 'plant' THEN 'plant_name'
            WHEN name IN ('unit', 'generator', 'unit_gen', 'unit_generators') THEN 'unit_generator'
            WHEN name = 'province' THEN 'location'
            WHEN name IN ('fuel_type', 'energy_type') THEN 'fuel'
            WHEN name IN ('operator', 'owner', 'operator_and_owner', 'operator_owner_name') THEN 'operator_owner'
            ELSE name
        END
        FOR name IN plain
    ] AS names
    FROM (
        SELECT *,
            [trim(regexp_replace(lower(coalesce(cell, '')), '[^a-z0-9]+', '_', 'g'), '_') FOR cell IN cells] AS plain
        FROM lookup_sheets
    )
)
